"""Stream a few made-up files, stop midway, land more, restart: each line once."""

import time

from rawlake.plans.load import load_table
from rawlake.plans.sinks import read_lake
from rawlake.sources.landing import land_raw
from rawlake.spec import table_from_rows
from rawlake.streaming.ingest import running_null_counts, start_ingest


def _spec():
    return table_from_rows(
        {"flow": "demo", "target_table": "t", "partitions": "year", "where_condition": "row_num > 1"},
        [{"position": 1, "source_name": "A", "new_name": "a", "data_type": "integer"}])


def _files(spark, names):
    rows = [("2021", name, i, "HEADER" if i == 1 else (str(i) if i % 5 else "bad"))
            for name in names for i in range(1, 11)]
    return spark.createDataFrame(rows, "year string, file_name string, line_no long, line string")


def test_restart_keeps_every_line_once(spark, scratch):
    spec = _spec()
    incoming, lake, ckpt, counts = (f"{scratch}/in", f"{scratch}/lake", f"{scratch}/ckpt",
                                    f"{scratch}/counts")
    land_raw(_files(spark, ["a", "b", "c", "d"]), incoming, ("year",))
    query = start_ingest(spark, spec, incoming, lake, ckpt, max_files_per_trigger=1,
                         available_now=False, null_counts_location=counts)
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
        time.sleep(0.05)
    query.stop()
    land_raw(_files(spark, ["e", "f"]), incoming, ("year",))
    start_ingest(spark, spec, incoming, lake, ckpt, max_files_per_trigger=2,
                 null_counts_location=counts).awaitTermination()
    rows = read_lake(spark, lake, spec).collect()
    assert len(rows) == 6 * 9
    assert sorted(r.a for r in rows if r.a is not None) == sorted([i for i in range(2, 11) if i % 5] * 6)
    nulls = running_null_counts(spark, counts, spec).collect()
    assert [(r.year, r.column_name, r.null_count) for r in nulls] == [("2021", "a", 6 * 2)]


def test_streams_and_loads_share_a_lake(spark, scratch):
    spec = _spec()
    incoming, lake, ckpt = f"{scratch}/in", f"{scratch}/lake", f"{scratch}/ckpt"
    land_raw(_files(spark, ["a", "b"]), f"{scratch}/old", ("year",))
    load_table(spark, spec, f"{scratch}/old", lake, {"year": "2021"})
    assert read_lake(spark, lake, spec).count() == 2 * 9
    land_raw(_files(spark, ["c"]), incoming, ("year",))
    start_ingest(spark, spec, incoming, lake, ckpt).awaitTermination()
    assert read_lake(spark, lake, spec).count() == 3 * 9
    land_raw(_files(spark, ["d"]), incoming, ("year",))
    start_ingest(spark, spec, incoming, lake, ckpt).awaitTermination()
    assert read_lake(spark, lake, spec).count() == 4 * 9
    load_table(spark, spec, incoming, lake, {"year": "2021"})
    assert read_lake(spark, lake, spec).count() == 2 * 9


def test_many_small_files_are_listed_in_few_tasks(spark, scratch):
    spec, count = _spec(), 3 * max(32, spark.sparkContext.defaultParallelism)
    land_raw(_files(spark, [f"f{i}" for i in range(count)]), f"{scratch}/in", ("year",))
    query = start_ingest(spark, spec, f"{scratch}/in", f"{scratch}/lake", f"{scratch}/ckpt")
    query.awaitTermination()
    assert read_lake(spark, f"{scratch}/lake", spec).count() == count * 9
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    stages = [tracker.getStageInfo(s) for job in jobs for s in job.stageIds]
    assert 1 < max(s.numTasks for s in stages if s) < count
