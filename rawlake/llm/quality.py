"""Quality rules for prose, run as a short-circuit cascade of SQL expressions.

A text is rejected if any rule rejects it, so the order of the rules changes
only the work. Each rule is timed on a sample, with the counts it needs, and the
cascade starts with the one that rejects most for its cost, then the one that
rejects most of what is left, and so on. Everything is built-in Spark SQL.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.llm.saved import saved

BLANKS = r"[ \t-\r]+"
SAMPLE_ROWS = 4000

# Each rule rejects a text for which it is true. Rules see text, words, lines
# (those with a word) and the counts of text_counts().
RULES = {
    "few words": "n_words < 50",
    "repeats itself": "100 * n_repeat_words > 50 * n_words",
    "words too short or too long": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many symbols": "10 * n_symbols > n_words",
    "repeated lines": "2 * n_dup_lines > size(lines)",
    "list of points": r"10 * size(filter(lines, line -> line rlike '^\\s*[-*•]')) > 9 * size(lines)",
    "cut-off lines": r"10 * size(filter(lines, line -> line rlike '(\\.\\.\\.|…)\\s*$')) > 3 * size(lines)",
    "words without letters": r"10 * size(filter(words, word -> word rlike '\\p{L}')) < 6 * n_words",
}
BASE_RULES = ("few words", "repeats itself")


def _repeated_words() -> Column:
    """Words in three-word windows that occur more than once.

    Window hashes are sorted with their places; those next to an equal hash
    are repeats. Each then adds the words that the window before it has not.
    """
    at = F.transform(
        F.filter("windows", lambda w, i: w["hash"].eqNullSafe(F.get("windows", i - 1)["hash"])
                 | w["hash"].eqNullSafe(F.get("windows", i + 1)["hash"])), lambda w: w["at"])
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).alias("last"))
    return F.aggregate(F.array_sort(at), start, lambda done, place: F.struct(
        (done["covered"] + F.least(F.lit(3), place - done["last"])).alias("covered"), place.alias("last")),
        lambda done: done["covered"])


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with words, lines and the counts that rules use.

    Adds n_words, word_chars (characters in words), n_symbols (of #*$%&|<>),
    n_dup_lines (lines with a word that equal an earlier one) and
    n_repeat_words. Columns of these names in ``docs`` must be gone. Windows
    are compared by 64-bit hash. Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    long = lambda column: column.cast("long")
    split = docs.withColumns({
        "words": F.array_remove(F.split(text, BLANKS), ""),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
        "n_symbols": long(F.octet_length(text) - F.octet_length(F.regexp_replace(text, r"[#*$%&|<>]", "")))})
    hashed = split.withColumn("hashes", F.when(F.size("words") > 2, F.transform(
        F.slice("words", F.lit(1), F.size("words") - 2),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))))
    sorted_windows = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    windows = hashed.withColumn("windows", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"), sorted_windows))
    return windows.withColumns({
        "n_words": long(F.size("words")),
        "word_chars": long(F.length(F.array_join("words", ""))),
        "n_dup_lines": long(F.size("lines") - F.size(F.array_distinct("lines"))),
        "n_repeat_words": F.coalesce(_repeated_words(), F.lit(0).cast("long"))}).drop("hashes", "windows")


def _rule_costs(sample: DataFrame, flags: dict[str, Column]) -> dict[str, int]:
    """What each rule costs with the counts it needs, as a power of two.

    Spark computes only the counts that a rule reads. The first run compiles the
    code; of the next two, the faster counts. An empty job's time is taken off,
    and a quarter of it is the unit, so chance hardly changes the order.
    """
    seconds = {}
    for name, flag in {None: F.lit(False), **flags}.items():
        job, times = text_counts(sample).agg(F.count_if(flag)), []
        for _ in range(3):
            start = time.perf_counter()
            job.collect()
            times.append(time.perf_counter() - start)
        seconds[name] = min(times[1:])
    idle = seconds[None]
    return {name: 2 ** round(math.log2(max(1.0, 4 * (seconds[name] - idle) / idle))) for name in flags}


def rule_order(docs: DataFrame, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by rejections per cost, measured on about ``sample_rows`` rows.

    A rule counts only for what the rules before it let pass. Of equals, the
    cheaper rule and then the one named first goes first.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = saved(docs.sample(min(1.0, sample_rows / total), seed=0), "rule-sample")
    flags = {name: F.coalesce(F.expr(rule), F.lit(False)) for name, rule in rules.items()}
    costs = _rule_costs(sample, flags)
    # One row per combination of verdicts, whatever the number of texts.
    verdicts = text_counts(sample).groupBy(F.array(*flags.values()).alias("rejects")).count().collect()
    names, left, order = list(rules), [(row["rejects"], row["count"]) for row in verdicts], []
    while len(order) < len(names):
        rejected = {name: sum(count for rejects, count in left if rejects[place])
                    for place, name in enumerate(names) if name not in order}
        best = max(rejected, key=lambda name: (rejected[name] / costs[name], -costs[name]))
        order.append(best)
        left = [(rejects, count) for rejects, count in left if not rejects[names.index(best)]]
    return order


def judge_quality(docs: DataFrame, rules: dict[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id column, the counts, and ``rejected_by``.

    That is the first rule of the cascade that rejects the text, or null if it
    passes all. Null and empty texts have no words and are rejected. Repeated
    rows are judged alike, an empty table gives no rows, and other columns are
    ignored.
    """
    rules = RULES if rules is None else rules
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = text_counts(source)
    cascade = F.lit(None).cast("string")
    for name in reversed(rule_order(source, rules)):
        cascade = F.when(F.expr(rules[name]), name).otherwise(cascade)
    return counted.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", cascade.alias("rejected_by"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the two base rules, and whether it is kept."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = F.expr(" OR ".join(f"({RULES[name]})" for name in BASE_RULES))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), F.isnull("rejected_by").alias("kept"))
