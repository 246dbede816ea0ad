"""How the filters of a corpus interact: what each removes, in every order of applying them.

Five filters look at whole texts. Four judge a text alone: too few words (A), too few
distinct ones (B), too many capital letters (C), signs that prose does not need (D).
The fifth (E) fails a text that a document of smaller id also has.

Whether such a document exists is found by a left-semi join on the text's hash, the exact
text and a smaller id. Only texts whose hash occurs under several ids are shuffled for
it, and each of them meets one row, the smallest id with that text, however many
copies there are. The copies of a text are dealt to as many places as their number asks for. The ids found are united with those failing the other filters, and
documents are counted by the combination of filters that they fail. All orders of the
filters follow from these few counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import ID, TEXT, arrow_schema, documents, split_batch, written
from cluster_anomaly.session import join_small, read_table

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
TASK_COPIES = 200  # copies of one text that are compared in one place
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(128, 192))  # bytes that do not begin a character


@dataclass(frozen=True)
class Limits:
    """What a text needs to pass the filters that judge it alone."""

    least_words: int = 200
    least_distinct_percent: int = 50
    most_capital_percent: int = 3
    signs: bytes = b"#$%&*|"

    def failed(self, text: bytes) -> int:
        """The failed filters of a UTF-8 text, one bit each. Words are parted by ASCII white space."""
        words, size = text.split(), len(text)
        capitals = size - len(text.translate(None, CAPITALS))
        characters = len(text.translate(None, CONTINUATION))
        return ((len(words) < self.least_words)
                | (100 * len(set(words)) < self.least_distinct_percent * len(words)) << 1
                | (100 * capitals > self.most_capital_percent * characters) << 2
                | (len(text.translate(None, self.signs)) < size) << 3)


def failed_filters(docs: DataFrame, limits: Limits = Limits(), id_col: str = ID, text_col: str = TEXT,
                   part_col: str = "lang") -> DataFrame:
    """``doc_id, part, text_hash, failed, n``: the failed filters of every document, as bits.

    NULL texts count as empty, a NULL part as ``''``. Rows equal in id, part and text
    are one result row with their number ``n``. A document without an id has no
    smaller one, and is none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias(ID), F.coalesce(part_col, F.lit("")).alias("part"),
                       F.coalesce(text_col, F.lit("")).alias(TEXT))
    rows = rows.withColumn("text_hash", F.xxhash64(TEXT))
    schema = f"{ID} long, part string, text_hash long, failed int"
    columns = arrow_schema(schema)

    def judge(batches):
        for batch in batches:
            for cut in split_batch(batch):
                failed = [limits.failed(t) for t in cut.column(3).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([*cut.columns[:3], pa.array(failed, pa.int32())],
                                                 schema=columns)

    alone = written(rows.select(ID, "part", "text_hash", TEXT).mapInArrow(judge, schema), "filters")
    repeated = alone.groupBy("text_hash").agg(
        F.min(ID).alias("low"), F.max(ID).alias("high"), F.count("*").alias("n")).where(
        "low < high").select("text_hash", F.ceil(F.col("n") / TASK_COPIES).alias("places"))
    copies = join_small(rows, repeated, "text_hash").withColumn("place", F.pmod(F.xxhash64(ID), "places"))
    first = copies.groupBy("text_hash", TEXT).agg(F.min(ID).alias("first_id"), F.max("places").alias("places"))
    first = first.withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), F.col("places") - 1)))
    later = copies.alias("c").join(first.alias("f"), F.expr(
        f"c.text_hash = f.text_hash AND c.place = f.place AND c.{TEXT} = f.{TEXT} AND f.first_id < c.{ID}"),
        "left_semi")
    found = alone.withColumn("n", F.lit(1)).unionByName(later.select(
        ID, "part", "text_hash", F.lit(COPY).alias("failed"), F.lit(0).alias("n")))
    return found.groupBy(ID, "part", "text_hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))


def audit_orders(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcome of each step of every order of the filters, per part.

    ``labels`` holds ``doc_id``, ``quality`` and ``toxic``; documents without a label, or
    with NULL there, are lost as neither. Labels of a repeated id count if one of them does.
    """
    known = labels.groupBy(ID).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                   F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    combinations = failures.join(known, ID, "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])
    letters = F.concat(*[F.when(F.col("failed").bitwiseAND(1 << k) > 0, f).otherwise("")
                         for k, f in enumerate(FILTERS)])
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = combinations.withColumn("failed", letters).withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    steps = steps.withColumns({"own": F.expr("substring(filter_order, step, 1)"),
                               "before": F.expr("substring(filter_order, 1, step - 1)")})
    passed = F.expr("translate(before, failed, '') = before")  # no earlier filter failed
    fails = F.expr("contains(failed, own)")

    def total(condition, column="n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    table = steps.groupBy("part", "filter_order", "step", "own").agg(
        total(passed & ~fails).alias("kept"), total(passed & fails).alias("removed"),
        total(~passed & fails).alias("redundant"), total(F.expr("failed = own")).alias("unique_fails"),
        total(passed & fails, "good").alias("good_lost"), total(passed & fails, "toxic").alias("toxic_lost"))
    share = table.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return table.join(share, ["part", "own"]).drop("own")


def filter_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filters over every document of the corpus, per language."""
    failures = failed_filters(documents(spark, data_dir))
    return audit_orders(failures, read_table(spark, data_dir, "labels"))
