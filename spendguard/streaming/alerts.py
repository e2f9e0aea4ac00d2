"""Every budget's spend and alert message, kept current while expenses and budget edits arrive.

One stream carries both feeds. A micro-batch appends its spend to a log of daily totals and adds it
to the stored spend of the budgets it falls into. Only budgets edited in the micro-batch are summed
up from the whole log, as they may have a new owner, category or period. Both logs are sorted by a
bucket, a hash of user and category. A micro-batch asks only for the buckets it touches, and
Parquet's statistics let Spark skip the files and row groups that hold others. So its work follows
what arrived, not the number of budgets or the length of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendguard.functions.alerts import alert_message
from spendguard.functions.parsing import day_start
from spendguard.operators.alerts import ALERT_COLUMNS, alerts_with_budget
from spendguard.operators.lookups import rows_with_keys
from spendguard.operators.spend import budget_period_spend
from spendguard.schemas import TOTAL
from spendguard.streaming import logs
from spendguard.streaming.budget_changes import BUDGET_CHANGES, WATCHED
from spendguard.streaming.expenses import distinct_stream, with_trigger

BUCKETS = 1024
FEWEST_FILES = 8  # of a micro-batch, where it has that many partitions
ROWS_PER_FILE = 1_000_000
DAILY_KEYS = ["bucket", "user_id", "category_name", "spend_day"]


def _bucket(user: str, category: str) -> Column:
    return F.pmod(F.xxhash64(user, category), F.lit(BUCKETS)).cast("int")


def _total(amounts: Column | str) -> Column:
    return F.sum(amounts).cast(TOTAL)


def _daily(spend: DataFrame) -> DataFrame:
    """New spend per user, category and day, and of that what is stamped at midnight."""
    day = F.to_date("expense_date")
    keys = [_bucket("user_id", "category_name").alias("bucket"), "user_id", "category_name", day.alias("spend_day")]
    at_midnight = F.when(F.col("expense_date") == day_start(day), F.col("amount"))
    return spend.groupBy(*keys).agg(_total("amount").alias("day_spent"), _total(at_midnight).alias("midnight_spent"))


def _daily_totals(published: DataFrame) -> DataFrame:
    return published.groupBy(*DAILY_KEYS).agg(*[_total(c).alias(c) for c in ("day_spent", "midnight_spent")])


def _latest_alerts(published: DataFrame) -> DataFrame:
    """Each budget's row from the newest batch that published it, unless it was removed.

    A budget that moved to another bucket was removed from its old one in the same batch.
    """
    newest = Window.partitionBy("budget_id").orderBy(F.col(logs.BATCH_COLUMN).desc())
    latest = published.withColumn("_age", F.rank().over(newest)).where((F.col("_age") == 1) & ~F.col("removed"))
    return latest.select("bucket", *ALERT_COLUMNS)


def _latest_edits(changes: DataFrame) -> DataFrame:
    """One row per edited budget: its last version, and the owner and category before the first."""
    last = F.max_by(F.struct(*WATCHED, "removed"), "version")
    first = F.min_by(F.struct("old_user_id", "old_category"), "version")
    edits = changes.groupBy("budget_id").agg(last.alias("last"), first.alias("first")).select("budget_id", "last.*", "first.*")
    return edits.withColumns({"bucket": _bucket("user_id", "category"), "old_bucket": _bucket("old_user_id", "old_category")})


def _files(rows: int) -> int:
    """Into how many files a micro-batch of so many rows is written: few for small ones, more as they grow."""
    return max(FEWEST_FILES, -(-rows // ROWS_PER_FILE))


def _in_buckets_of(log: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of a log that lies in the buckets of ``rows``."""
    buckets = [r["bucket"] for r in rows.select("bucket").distinct().collect()]  # at most BUCKETS numbers
    return log.where(F.col("bucket").isin(buckets))


def _edited_alerts(edits: DataFrame, daily: DataFrame) -> DataFrame:
    """The alert rows of edited budgets, from all spend so far."""
    budgets = edits.where(~F.col("removed")).select("bucket", "budget_id", *WATCHED)
    keys = budgets.select("user_id", F.col("category").alias("category_name")).distinct()
    totals = _daily_totals(rows_with_keys(_in_buckets_of(daily, budgets), keys, ["user_id", "category_name"])).drop("bucket")
    return alerts_with_budget(budgets, daily=totals).select("bucket", *ALERT_COLUMNS, F.lit(False).alias("removed"))


def _raised_alerts(published: DataFrame, edits: DataFrame, new_spend: DataFrame) -> DataFrame:
    """The alert rows of budgets that were not edited but whose spend changes: what they had, and the new spend."""
    known = _latest_alerts(_in_buckets_of(published, new_spend)).join(edits.select("budget_id"), "budget_id", "left_anti")
    spent_on = new_spend.select("user_id", F.col("category_name").alias("category")).distinct()
    budgets = rows_with_keys(known, spent_on, ["user_id", "category"]).select("bucket", "budget_id", *WATCHED, F.col("spent").alias("spent_before"))
    added = budget_period_spend(budgets, daily=new_spend.drop("bucket")).where("spent <> 0")
    total = added.withColumn("spent", (F.col("spent_before") + F.col("spent")).cast(TOTAL))
    return total.withColumn("message", alert_message("spent", "amount")).select("bucket", *ALERT_COLUMNS, F.lit(False).alias("removed"))


def _removed_alerts(edits: DataFrame) -> DataFrame:
    """Marks budgets that are gone, or that moved to another bucket, in the bucket that held them."""
    left = edits.where("removed or bucket <> old_bucket").where("old_user_id is not null")
    return left.select(F.col("old_bucket").alias("bucket"), "budget_id", F.lit(True).alias("removed"))


def start_alert_stream(
    expenses: DataFrame, budget_changes: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 100
) -> StreamingQuery:
    """Starts the alert job on a stream of expense records and one of budget changes.

    Records count once however often they are delivered, and however late. A budget created or edited
    after its expenses arrived counts them too. The order in which the two streams advance does
    not affect the result. ``current_alerts`` reads the table.
    """
    spark = expenses.sparkSession
    spend = distinct_stream(expenses, ["user_id", "category_name", "amount", "expense_date"])
    expense, budget = F.struct("user_id", "category_name", "amount", "expense_date"), F.struct(*BUDGET_CHANGES.fieldNames())
    events = spend.select(expense.alias("expense")).unionByName(budget_changes.select(budget.alias("budget")), allowMissingColumns=True)
    daily_path, alerts_path = f"{output_path}/daily", f"{output_path}/alerts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        edits = _latest_edits(batch.where("budget is not null").select("budget.*")).persist()
        try:
            files = _files(batch.count())
            new_spend = _daily(batch.where("expense is not null").select("expense.*"))
            logs.write_batch(new_spend.coalesce(files).sortWithinPartitions("bucket"), daily_path, batch_id)
            new_spend = spark.read.schema(new_spend.schema).parquet(f"{daily_path}/{logs.BATCH_COLUMN}={batch_id}")
            rows = _edited_alerts(edits, logs.published(spark, daily_path)).unionByName(_removed_alerts(edits), allowMissingColumns=True)
            known = logs.published(spark, alerts_path, below=batch_id)
            if known is not None:
                rows = rows.unionByName(_raised_alerts(known, edits, new_spend))
            # Only the finished rows are brought together; the joins before keep all their tasks.
            logs.write_batch(rows.repartition(files, "bucket").sortWithinPartitions("bucket"), alerts_path, batch_id)
        finally:
            edits.unpersist()
            batch.unpersist()
        by_bucket = lambda df: df.repartitionByRange("bucket").sortWithinPartitions("bucket")
        logs.compact(daily_path, batch_id, compact_every, lambda: by_bucket(_daily_totals(logs.published(spark, daily_path))))
        logs.compact(
            alerts_path,
            batch_id,
            compact_every,
            lambda: by_bucket(_latest_alerts(logs.published(spark, alerts_path)).withColumn("removed", F.lit(False))),
        )

    return with_trigger(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish), trigger).start()


def current_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Every budget's alert as of the newest finished micro-batch."""
    published = logs.published(spark, f"{output_path}/alerts")
    if published is None:
        raise FileNotFoundError(f"no alert batches under {output_path}/alerts")
    return _latest_alerts(published).select(*ALERT_COLUMNS)
