"""End-to-end loads on small made-up raw files: values, reload states, plans."""

import datetime as dt
from decimal import Decimal

import pytest

from rawlake.plans.load import lake_rows, load_flow, load_table
from rawlake.plans.sinks import read_lake
from rawlake.sources.landing import land_raw
from rawlake.spec import FlowSpec, MappingError, table_from_rows

# Made-up order export: header lines, quotes, a bad amount and date, a short
# line, an extra field.
ORDERS = {
    ("2021", "01", "a.csv"): ["ID|CUSTOMER|AMOUNT|DATE", '1|"Acme"|1.234,56|20210105',
                              '2|"Borealis"|12,50-|20210131', "2||oops|00000000", "3|\\N|7",
                              "4|Dune|0,10|20210102|extra"],
    ("2021", "02", "b.csv.gz"): ["ID|CUSTOMER|AMOUNT|DATE", "1|Acme|5,00|20210201"],
    ("2022", "01", "c.csv"): ["ID|CUSTOMER|AMOUNT|DATE", "9|Zeta|1,00|20220101"],
}


def orders_table():
    return table_from_rows(
        {"flow": "demo", "target_table": "orders", "source_filename": "orders_*.csv",
         "partitions": "year,month", "decimal_format": "sap", "remove_quotes": '"',
         "where_condition": "row_num > 1"},
        [{"position": 1, "source_name": "ID", "new_name": "order_id", "data_type": "bigint", "key": "y"},
         {"position": 2, "source_name": "CUSTOMER", "new_name": "customer", "data_type": "varchar",
          "length": "5", "nullable": "yes"},
         {"position": 3, "source_name": "AMOUNT", "new_name": "amount", "data_type": "decimal"},
         {"position": 4, "source_name": "DATE", "new_name": "order_date", "data_type": "date"}])


def land_orders(spark, folder, files=ORDERS):
    rows = [(y, m, name, i, text) for (y, m, name), lines in files.items()
            for i, text in enumerate(lines, start=1)]
    lines = spark.createDataFrame(rows, "year string, month string, file_name string, line_no long, line string")
    land_raw(lines, folder, ("year", "month"))


def test_delimited_load_values(spark, scratch):
    raw, lake = f"{scratch}/raw", f"{scratch}/lake"
    land_orders(spark, raw)
    result = load_table(spark, orders_table(), raw, lake, {"year": "2021"})
    assert result.rows_written == 6
    got = sorted(tuple(r) for r in read_lake(spark, lake, orders_table()).collect())
    assert got == sorted([
        (1, "Acme", Decimal("1234.56"), dt.date(2021, 1, 5), "2021", "01"),
        (2, "Borea", Decimal("-12.50"), dt.date(2021, 1, 31), "2021", "01"),
        (2, "", None, None, "2021", "01"),
        (3, None, Decimal("7.00"), None, "2021", "01"),
        (4, "Dune", Decimal("0.10"), dt.date(2021, 1, 2), "2021", "01"),
        (1, "Acme", Decimal("5.00"), dt.date(2021, 2, 1), "2021", "02"),
    ])


def _months(spark, lake):
    rows = read_lake(spark, lake, orders_table()).groupBy("year", "month").count().collect()
    return {(r.year, r.month): r["count"] for r in rows}


def test_reload_states(spark, scratch):
    raw, lake = f"{scratch}/raw", f"{scratch}/lake"
    land_orders(spark, raw)
    spec = orders_table()
    load_table(spark, spec, raw, lake, None)
    assert _months(spark, lake) == {("2021", "01"): 5, ("2021", "02"): 1, ("2022", "01"): 1}
    load_table(spark, spec, raw, lake, {"year": "2021", "month": "01"})
    load_table(spark, spec, raw, lake, {"year": "2021", "month": "01"})
    assert _months(spark, lake) == {("2021", "01"): 5, ("2021", "02"): 1, ("2022", "01"): 1}
    with pytest.raises(MappingError, match="Missing partition"):
        load_table(spark, spec, raw, lake, {"month": "01"})
    assert _months(spark, lake) == {("2021", "01"): 5, ("2021", "02"): 1, ("2022", "01"): 1}
    load_table(spark, spec, raw, lake, {"year": "2020", "month": "12"})
    assert _months(spark, lake) == {("2021", "01"): 5, ("2021", "02"): 1, ("2022", "01"): 1}
    only_jan = {k: v for k, v in ORDERS.items() if k[:2] == ("2021", "01")}
    raw2 = f"{scratch}/raw2"
    land_orders(spark, raw2, only_jan)
    load_table(spark, spec, raw2, lake, {"year": "2021"})
    assert _months(spark, lake) == {("2021", "01"): 5, ("2022", "01"): 1}
    load_table(spark, spec, f"{scratch}/nothing", lake, {"year": "2021"})
    assert _months(spark, lake) == {("2022", "01"): 1}


def test_dry_run_writes_nothing(spark, scratch):
    raw, lake = f"{scratch}/raw", f"{scratch}/lake"
    land_orders(spark, raw)
    result = load_table(spark, orders_table(), raw, lake, {"year": "2021"}, dry_run=True)
    assert result.rows.count() == 6
    assert read_lake(spark, lake, orders_table()).count() == 0


def test_append_adds_rows(spark, scratch):
    raw, lake = f"{scratch}/raw", f"{scratch}/lake"
    land_orders(spark, raw)
    for _ in range(2):
        load_table(spark, orders_table(), raw, lake, {"year": "2022"}, mode="append")
    assert read_lake(spark, lake, orders_table()).count() == 2


def test_flow_stops_at_first_failure(spark, scratch):
    raw = f"{scratch}/raw"
    land_orders(spark, raw)
    good = orders_table()
    bad = table_from_rows({"flow": "demo", "target_table": "broken", "partitions": "year,month",
                           "use_source_name": "yes"},
                          [{"position": 1, "source_name": "no_such_column + 1", "new_name": "x",
                            "data_type": "bigint"}])
    flow = FlowSpec("demo", (good, bad, good))
    with pytest.raises(Exception) as info:
        load_flow(spark, flow, lambda t: raw, lambda t: f"{scratch}/lake/{t.name}", {"year": "2021"})
    assert [r.table for r in info.value.results] == ["orders", "broken"]
    assert read_lake(spark, f"{scratch}/lake/orders", good).count() == 6


def test_json_positional_load(spark, scratch):
    # Made-up events in a bare 2021/01 folder.
    rows = [("2021", "01", "e.json", 1, '{"id": 1, "Tags": ["alpha", "b"], "at": 1609459200999}'),
            ("2021", "01", "e.json", 2, '{"ID": "2", "tags": [], "at": "x", "other": true}'),
            ("2021", "01", "e.json", 3, ""),
            ("2021", "01", "e.json", 4, '{"id": 3}')]
    lines = spark.createDataFrame(rows, "p0 string, p1 string, file_name string, line_no long, line string")
    land_raw(lines, f"{scratch}/raw", ("p0", "p1"), hive=False)
    spec = table_from_rows(
        {"flow": "demo", "target_table": "events", "source_format": "json", "partitions": "year,month",
         "partitions_style": "non-hive"},
        [{"position": 1, "source_name": "id", "new_name": "id", "data_type": "bigint"},
         {"position": 2, "source_name": "tags", "new_name": "tags", "data_type": "array<varchar>",
          "length": "3"},
         {"position": 3, "source_name": "at", "new_name": "at", "data_type": "timestamp",
          "length": "unixtime_ms"}])
    load_table(spark, spec, f"{scratch}/raw", f"{scratch}/lake", {"year": "2021", "month": "01"})
    got = sorted(tuple(r) for r in read_lake(spark, f"{scratch}/lake", spec).collect())
    assert got == [(1, ["alp", "b"], dt.datetime(2021, 1, 1), "2021", "01"),
                   (2, None, None, "2021", "01"), (3, None, None, "2021", "01")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_prunes_partitions_and_stays_in_the_jvm(spark, scratch):
    raw = f"{scratch}/raw"
    land_orders(spark, raw)
    no_header_rule = table_from_rows(
        {"flow": "demo", "target_table": "orders", "partitions": "year,month"},
        [{"position": 1, "source_name": "ID", "new_name": "order_id", "data_type": "bigint"}])
    rows = lake_rows(spark, no_header_rule, raw, {"year": "2021", "month": "01"})
    plan = _plan(rows)
    assert "Window" not in plan and "BroadcastHashJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "year=2021/month=01" in plan or "PartitionFilters" in plan
    assert rows.count() == 6
    numbered = _plan(lake_rows(spark, orders_table(), raw, {"year": "2021"}))
    assert "Window" not in numbered and "BatchEvalPython" not in numbered


def test_load_partitions_replaces_only_listed(spark, scratch):
    from rawlake.plans.load import load_partitions

    raw, lake = f"{scratch}/raw", f"{scratch}/lake"
    land_orders(spark, raw)
    spec = orders_table()
    load_table(spark, spec, raw, lake, None)
    changed = dict(ORDERS)
    changed[("2021", "01", "a.csv")] = ORDERS[("2021", "01", "a.csv")][:2]
    changed[("2022", "01", "c.csv")] = ORDERS[("2022", "01", "c.csv")] + ["10|New|2,00|20220102"]
    raw2 = f"{scratch}/raw2"
    land_orders(spark, raw2, changed)
    result = load_partitions(spark, spec, raw2, lake, [{"year": "2022", "month": "01"}])
    assert result.rows_written == 2
    assert _months(spark, lake) == {("2021", "01"): 5, ("2021", "02"): 1, ("2022", "01"): 2}
    with pytest.raises(MappingError, match="Missing partition"):
        load_partitions(spark, spec, raw2, lake, [{"year": "2021"}])


def test_quarantine_splits_failing_lines(spark, scratch):
    from rawlake.plans.load import load_with_quarantine

    raw = f"{scratch}/raw"
    land_orders(spark, raw)
    quarantined = load_with_quarantine(spark, orders_table(), raw, f"{scratch}/lake",
                                       f"{scratch}/quarantine", f"{scratch}/staging",
                                       {"year": "2021", "month": "01"})
    got = sorted((r.line_no, r.line, tuple(r.failed_columns)) for r in quarantined.collect())
    assert got == [(4, "2||oops|00000000", ("amount", "order_date"))]
    kept = read_lake(spark, f"{scratch}/lake", orders_table())
    assert kept.count() == 4


def test_load_by_name_is_visible_at_once(spark, scratch):
    from rawlake.plans import tables
    from rawlake.plans.provision import Catalog

    location, spec = f"{scratch}/raw", orders_table()
    land_orders(spark, location)
    names = Catalog(spark, f"{scratch}/catalog")
    raw, lake = names.raw("orders"), names.lake("orders")
    tables.create_raw_table(spark, raw, spec, location)
    tables.create_lake_table(spark, lake, spec, f"{scratch}/lake")
    with pytest.raises(MappingError, match="Missing partition: year"):
        tables.load_declared_partition(spark, raw, lake, spec, location, {"month": 1})
    assert spark.table(lake).count() == 0
    assert spark.sql(f"SHOW PARTITIONS {raw}_lines").count() == 0
    for _ in range(2):
        tables.load_declared_partition(spark, raw, lake, spec, location, {"year": 2021, "month": 1})
        assert spark.table(lake).count() == 5
    tables.load_declared_partition(spark, raw, lake, spec, location, {"year": 2022, "month": 1})
    assert spark.table(lake).count() == 6


def test_quarantine_tells_bad_arrays_from_absent_ones(spark, scratch):
    from rawlake.plans.load import load_with_quarantine

    # Made-up events: a good, an empty, a missing and two bad arrays.
    tags = ['"tags": ["a"]', '"tags": []', '"other": 1', '"tags": "none"', '"tags": {"a": 1}']
    rows = [("2021", "e.json", i, f'{{"id": {i}, {text}}}') for i, text in enumerate(tags, 1)]
    land_raw(spark.createDataFrame(rows, "year string, file_name string, line_no long, line string"),
             f"{scratch}/raw", ("year",))
    spec = table_from_rows(
        {"flow": "demo", "target_table": "events", "source_format": "json", "partitions": "year"},
        [{"position": 1, "source_name": "id", "new_name": "id", "data_type": "bigint"},
         {"position": 2, "source_name": "tags", "new_name": "tags", "data_type": "array<varchar>"}])
    bad = load_with_quarantine(spark, spec, f"{scratch}/raw", f"{scratch}/lake", f"{scratch}/quarantine",
                               f"{scratch}/staging", {"year": "2021"})
    assert sorted((r.line_no, r.failed_columns) for r in bad.collect()) == [(4, ["tags"]), (5, ["tags"])]


def test_a_year_and_whole_tables_load_by_name(spark, scratch):
    from rawlake.plans import tables
    from rawlake.plans.load import FlowLoadError
    from rawlake.plans.provision import Catalog, load_provisioned_flow, provision_flow

    orders = orders_table()
    plain = table_from_rows({"flow": "demo", "target_table": "notes", "source_filename": "notes.csv", "partitions": ""},
                            [{"position": 1, "source_name": "A", "new_name": "a", "data_type": "integer", "nullable": "y"}])
    land_orders(spark, f"{scratch}/raw/{orders.raw_key}")
    notes = spark.createDataFrame([("n.csv", 1, "1"), ("n.csv", 2, "x")], "file_name string, line_no long, line string")
    land_raw(notes, f"{scratch}/raw/{plain.raw_key}")
    flow, names = FlowSpec("demo", (orders, plain)), Catalog(spark, f"{scratch}/catalog")
    raw_of, lake_of = (lambda t: f"{scratch}/raw/{t.raw_key}"), (lambda t: f"{scratch}/lake/{t.name}")
    provision_flow(spark, flow, names, raw_of, lake_of)

    def state():
        months = spark.table(names.lake("orders")).groupBy("year", "month").count().collect()
        return {(row.year, row.month): row["count"] for row in months}, spark.table(names.lake("notes")).count()

    everything = {("2021", "01"): 5, ("2021", "02"): 1, ("2022", "01"): 1}
    load_provisioned_flow(spark, flow, names, raw_of)
    assert state() == (everything, 2)
    # A lake month of the year without raw files goes; other years stay.
    spark.sql(f"INSERT INTO {names.lake('orders')} PARTITION (year = '2021', month = '07') VALUES (1, 'a', 1, NULL)")
    spark.sql(f"INSERT INTO {names.lake('orders')} PARTITION (year = '2020', month = '07') VALUES (1, 'a', 1, NULL)")
    load_provisioned_flow(spark, flow, names, raw_of, {"year": 2021})
    assert state() == (everything | {("2020", "07"): 1}, 2)
    tables.drop_tables(spark, [names.lake("orders")])
    with pytest.raises(FlowLoadError) as failed:
        load_provisioned_flow(spark, flow, names, raw_of)
    assert [result.table for result in failed.value.results] == ["orders"]
