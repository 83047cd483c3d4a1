-- Raw gender codes with what each recode preset makes of them.
SELECT table_name, code, count(*) AS rows,
       CASE WHEN code = 'F' THEN 'Masculino' ELSE 'Feminino' END AS as_written,
       CASE code WHEN 'F' THEN 'Feminino' WHEN 'M' THEN 'Masculino' END AS corrected
FROM (SELECT 'shopper' AS table_name, gender AS code FROM shopper
      UNION ALL SELECT 'employee', gender FROM employee)
GROUP BY table_name, code
