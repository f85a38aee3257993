import pytest

from rawlake.operators.validate import mapping_violations
from rawlake.spec import MappingError, is_true, partition_prefix, table_from_rows


def test_flags():
    for v in ("yes", "Y", "TRUE", "t", "si", "1", " Yes "):
        assert is_true(v)
    for v in (None, "", "no", "0", "x"):
        assert not is_true(v)


def test_partition_prefix_rules():
    parts = ("year", "month")
    assert partition_prefix(parts, {"year": "2024", "month": "12"}) == [("year", "2024"), ("month", "12")]
    assert partition_prefix(parts, {"year": 2024, "month": 1}) == [("year", "2024"), ("month", "01")]
    assert partition_prefix(parts, {"year": "2023"}) == [("year", "2023")]
    assert partition_prefix(parts, {"year": "2023", "month": ""}) == [("year", "2023")]
    assert partition_prefix(parts, {"day": "01"}) == []
    assert partition_prefix((), {"year": "2024"}) == []
    with pytest.raises(MappingError, match="Missing partition"):
        partition_prefix(parts, {"month": "12"})
    with pytest.raises(MappingError):
        partition_prefix(parts, {"year": "20245"})


def _table(**options):
    row = {"flow": "f", "target_table": "Orders", "source_filename": "ord-{{date}}_*.csv",
           "partitions": "year, month", "where_condition": "row_num > 1"}
    row.update(options)
    columns = [
        {"position": 1, "source_name": "ID", "new_name": "Order_ID", "data_type": "BIGINT", "key": "yes"},
        {"position": 2, "source_name": "", "new_name": "", "data_type": ""},
        {"position": 3, "source_name": "AMOUNT", "new_name": "amount", "data_type": "Decimal",
         "length": "10.3", "nullable": "y"},
        {"position": 4, "source_name": "DAY", "new_name": "day", "data_type": "date", "length": "d/M/YYYY"},
    ]
    return table_from_rows(row, columns)


def test_blank_rows_take_no_position():
    t = _table()
    assert [c.raw_name for c in t.columns] == ["col1", "col2", "col3"]
    assert [c.name for c in t.columns] == ["order_id", "amount", "day"]
    assert t.column("amount").decimal_precision == (10, 3)
    assert t.column("day").own_format == "d/M/YYYY"
    assert t.key_columns == ("order_id",)
    assert t.not_null_columns == ("order_id", "day")
    assert t.partitions == ("year", "month")
    assert t.raw_key == "ord"
    assert t.name == "orders"
    assert t.needs_row_number()


def test_formulas_widen_the_raw_columns():
    t = _table(use_source_name="yes", where_condition="col7 = 'x'")
    assert t.uses_formulas
    assert t.raw_columns[-1] == "col7"


def test_json_sources_use_lower_case_keys():
    t = table_from_rows({"flow": "f", "target_table": "ev", "source_format": "JSON"},
                        [{"position": 1, "source_name": "ID", "new_name": "id", "data_type": "bigint"}])
    assert t.is_json and t.raw_columns == ("id",)


def test_mapping_violations(spark):
    # Made-up mapping rows, invalid on purpose.
    tables = spark.createDataFrame([
        ("f", "a", "year", "hive", None),
        ("f", "b", "", "flat", None),
        ("f", "A", "", "hive", None),
        ("f", "old", "", "hive", "yes"),
    ], "flow string, target_table string, partitions string, partitions_style string, exclude_table string")
    columns = spark.createDataFrame([
        ("f", "a", 1, "X", "x", "bigint"),
        ("f", "a", 2, "Y", "X", "integer"),
        ("f", "a", 3, "Z", "year", "char"),
        ("f", "a", 4, "W", "w w", "map"),
        ("f", "a", 5, "", "", "map"),
        ("f", "a", 6, "V", "", "varchar"),
        ("f", "old", 1, "Q", "q.q", "map"),
    ], "flow string, target_table string, position int, source_name string, new_name string, data_type string")
    got = sorted((r.target_table, r.position, r.rule) for r in mapping_violations(tables, columns).collect())
    assert got == sorted([
        ("b", None, "bad_style"), ("A", None, "duplicate_table"),
        ("a", 2, "duplicate_name"), ("a", 3, "partition_clash"),
        ("a", 4, "bad_name"), ("a", 4, "bad_type"), ("a", 6, "blank_name"),
    ])


def test_invalid_tables_are_refused_one_by_one(spark, data_root):
    import os

    from rawlake.spec import load_flow

    folder = os.path.join(data_root, "odd")
    tables = spark.read.parquet(os.path.join(folder, "flow_tables.parquet"))
    columns = spark.read.parquet(os.path.join(folder, "flow_columns.parquet"))
    found = {(r.flow, r.target_table, r.position, r.rule)
             for r in mapping_violations(tables, columns).collect()}
    assert ("erp", "ledger", 8, "bad_type") in found
    assert ("erp", "movements", 7, "bad_type") in found
    flow = load_flow(tables, columns, "erp")
    assert flow.table("partners").name == "partners"
    with pytest.raises(MappingError, match="bad_type"):
        flow.table("ledger")
    with pytest.raises(MappingError):
        flow.active_tables()
