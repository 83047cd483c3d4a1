"""Database to landing to star, with an in-process Derby database (no server, no port)."""

import uuid

from pyspark.sql import functions as F

from retailstar.operators.checksums import checksums
from retailstar.operators.star import star_builders
from retailstar.plans import layers
from retailstar.sources.lake import CONSOLIDATION, Lake
from retailstar.sources.tables import CODE_SETS, SEPARATE_NAMES, SOURCE_TABLES, open_tables

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"
# Split columns per table for the parallel export.
SPLITS = {"sale": "id", "sale_item": "id_sale", "shopper": "id", "product": "id"}


def _load(spark, tables):
    url = f"jdbc:derby:memory:store_{uuid.uuid4().hex};create=true"
    for name in SOURCE_TABLES:
        tables[name].write.format("jdbc").options(url=url, dbtable=name, driver=DERBY).save()
    return url


def test_command_line_land_and_refresh(spark, data_dir, tmp_path, capsys):
    from retailstar import cli

    tables = open_tables(spark, f"{data_dir}/sf0.001")
    url = _load(spark, tables)
    lake = str(tmp_path / "lake")
    landed = cli.main(["land", lake, "--url", url, "--driver", DERBY, "--split", "sale=id", "--partitions", "3"], spark)
    assert landed == {n: tables[n].count() for n in SOURCE_TABLES}
    star = cli.main(["refresh", lake, "--sort", "--schema", "sale_item=id_sale bigint, id_product bigint, quantity int"], spark)
    assert star == {name: build(tables).count() for name, build in star_builders().items()}
    assert '"fact_sale"' in capsys.readouterr().out


def test_command_line_loads_fourteen_tables_with_the_corrected_recode(spark, data_dir, tmp_path):
    from retailstar import cli

    tables = open_tables(spark, f"{data_dir}/sf0.001")
    frames = {code_set: tables.code_list(code_set) for code_set in CODE_SETS}
    frames |= {SEPARATE_NAMES.get(n, n): tables[n] for n in SOURCE_TABLES if n != "ref_code"}
    url = f"jdbc:derby:memory:store_{uuid.uuid4().hex};create=true"
    for name, frame in frames.items():
        frame.write.format("jdbc").options(url=url, dbtable=name, driver=DERBY).save()
    lake = Lake(str(tmp_path / "lake"))
    cli.main(["load", lake.root, "--url", url, "--driver", DERBY, "--separate-lists", "--recode", "corrected"], spark)
    builders = star_builders("corrected")
    stored = {n: spark.read.parquet(lake.table(CONSOLIDATION, n)) for n in builders}
    direct = {n: build(tables) for n, build in builders.items()}
    assert sorted(checksums(spark, stored).collect()) == sorted(checksums(spark, direct).collect())
    counts = layers.gender_accounts(lake, spark, {"normalization": ["customer", "state"]}).collect()
    shopper = tables["shopper"]
    women, men = (shopper.where(F.col("gender") == code).count() for code in "FM")
    assert tuple(counts[0]) == ("normalization", "customer", shopper.count(), women, men, shopper.count() - women - men)
    assert tuple(counts[1]) == ("normalization", "state", frames["state"].count(), None, None, None)
