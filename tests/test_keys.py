import datetime as dt

from pyspark.sql import functions as F

from cargolens.functions import (
    code_norm,
    code_parts,
    expand_codes,
    expand_short_codes,
    light_code,
    normalize_sku,
    parse_stock_date,
    strict_code,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_sku_cases(spark):
    raw = ["SKU001", "sku-002", "  SKU003  ", "000SKU004", None, "A–B—C", "a b\tc\nd", "000", "0012", " x"]
    got = one_col(spark, raw, normalize_sku)
    assert got == ["SKU001", "SKU-002", "SKU003", "SKU004", None, "A-B-C", "ABCD", "0", "12", "X"]


def test_normalize_sku_is_idempotent(spark):
    raw = ["  hexu0002 - 00000022", "HEXU0002–00000024", "0a-b"]
    once = one_col(spark, raw, normalize_sku)
    assert one_col(spark, once, normalize_sku) == once


def test_code_forms(spark):
    raw = ["grx-l00-he--0325-1 ", "GRX–L00–HE–0001", " GRX-L00-SIM-0011,12 ", "--x--"]
    assert one_col(spark, raw, code_norm) == ["GRX-L00-HE-0325-1", "GRX-L00-HE-0001", "GRX-L00-SIM-001112", "X"]
    assert one_col(spark, raw, strict_code) == ["GRX-L00-HE-0325-1", "GRXL00HE0001", "GRX-L00-SIM-001112", "-X-"]
    assert one_col(spark, raw, light_code) == ["GRX-L00-HE-0325-1", "GRX–L00–HE–0001", "GRX-L00-SIM-0011,12", "-X-"]


def test_code_parts(spark):
    df = spark.createDataFrame([("GRX-L07-HE-0325-1",), ("A--NAN-B",), ("",)], "s string")
    rows = df.select(*code_parts(F.col("s"))).collect()
    assert list(rows[0]) == ["GRX", "L07", "HE", "0325", "1"]
    assert list(rows[1]) == ["A", None, "B", None, None]
    assert list(rows[2]) == [None] * 5


def test_expand_codes_examples(spark):
    got = one_col(spark, ["GRX-L07-HE-0087,90", "GRX-L07-HE-0325-1, 0325-2",
                          "GRX-L07-HE-0192,195,189,193,197,191", "X-L-HE-0087-1,88", "x-l-he-1"], expand_codes)
    assert got[0] == ["GRX-L07-HE-0087", "GRX-L07-HE-0090"]
    assert got[1] == ["GRX-L07-HE-0325-1", "GRX-L07-HE-0325-2"]
    assert len(got[2]) == 6 and all(len(c.split("-")[3]) == 4 for c in got[2])
    assert got[3] == ["X-L-HE-0087-1", "X-L-HE-0088-1"]
    assert got[4] == ["X-L-HE-1"]


def test_expand_short_codes(spark):
    got = one_col(spark, ["X-L-HE-0087,90", "X-L-HE-0192,195", "X-L-HE-0325-1, 0325-2", "NOCODE", "X-0087,9"],
                  expand_short_codes)
    assert got[0] == ["0087", "0090"]
    assert got[1] == ["0192", "0195"]
    assert got[2] == ["0325"]
    assert got[3] == []
    assert got[4] == ["0087"]


def test_parse_stock_date(spark):
    texts = ["2024-02-03", "2024-02-03 00:00:00", "14/02/2023", "16-Feb", "5-nov", "45000", "31/02/2024", "TBA",
             "--", "", None, " 2024-01-05 ", "0", "2024-2-3"]
    got = one_col(spark, texts, lambda c: parse_stock_date(c, 2024))
    assert got == [dt.date(2024, 2, 3), dt.date(2024, 2, 3), dt.date(2023, 2, 14), dt.date(2024, 2, 16),
                   dt.date(2024, 11, 5), dt.date(2023, 3, 15), None, None, None, None, None, dt.date(2024, 1, 5),
                   None, None]


def test_code_number(spark):
    from cargolens.functions import code_number
    assert one_col(spark, ["0014", "014", "14", "X-0000", "ABC", None], code_number) == ["14", "14", "14", "0", "ABC", None]


def test_provenance_numbers_rows(spark):
    from cargolens.operators.common import add_provenance
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("d",), ("e",)], "k string")
    out = add_provenance(df, "cases.xlsx", order=[F.asc("k")]).orderBy("row_id").collect()
    assert [(r.k, r.row_id) for r in out] == [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5)]
    assert "prov_sheet" not in add_provenance(df.withColumn("row_id", F.lit(1)), "f").columns
    assert add_provenance(df.withColumn("row_id", F.lit(1)), "f", sheet="S").first().prov_sheet == "S"
