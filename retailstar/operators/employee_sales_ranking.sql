-- Employees ranked by revenue within their department.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
a AS (SELECT e.id AS employee_key, e.id_department AS department_id,
             count(DISTINCT f.sale_key) AS sales, sum(f.amount_sale_price) AS revenue
      FROM f JOIN employee e ON f.employee_key = e.id
      GROUP BY e.id, e.id_department)
SELECT employee_key, department_id, sales, revenue,
       CAST(rank() OVER (PARTITION BY department_id ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS dept_rank
FROM a
