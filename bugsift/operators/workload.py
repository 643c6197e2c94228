"""Who ends up with the reports, and how many stand open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsift.operators.attributes import attribute_values, resolved_reports

OPEN_STATES = ("NEW", "UNCONFIRMED", "ASSIGNED", "REOPENED")


def assignment_handoffs(reports: DataFrame, history: DataFrame) -> DataFrame:
    """For everyone who held resolved reports, who had these reports last: holder, taker, n, share.

    A report counts once for each of its holders. Its taker is its latest assignee, ties by the largest name.
    """
    given = history.where((F.col("attribute") == "assigned_to") & F.col("what").isNotNull())
    given = given.join(resolved_reports(reports).select("id"), "id", "left_semi")
    held = given.groupBy("id", F.col("what").alias("holder")).agg(F.max("changed_at").alias("last"))
    takers = held.groupBy("id").agg(F.max(F.struct("last", "holder"))["holder"].alias("taker"))
    pairs = held.join(takers, "id").groupBy("holder", "taker").agg(F.count("*").alias("n"))
    return pairs.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("holder")))


def _month(seconds: str) -> Column:
    """The first day of the UTC month of a time in seconds."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(seconds) / 86400).cast("int")), "month")


def monthly_backlog(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Reports opened in each month and open at its end, by first product: product, month, n_opened, n_open.

    Without a status so far, an opened report is open. Each report brings one row a month in which its
    status changed, however often that was. The running totals then add up months, not reports.
    """
    opened = reports.select("id", _month("opening").alias("opened")).distinct()
    changes = history.where((F.col("attribute") == "bug_status") & F.col("what").isNotNull())
    states = changes.groupBy("id", _month("changed_at").alias("month")).agg(F.max(F.struct("changed_at", "what"))["what"].alias("status"))
    months = states.join(opened, "id").unionByName(opened.select("id", "opened", F.col("opened").alias("month")), allowMissingColumns=True)
    months = months.groupBy("id", "opened", "month").agg(F.max("status").alias("status"))

    in_order = Window.partitionBy("id").orderBy("month")
    status = F.last("status", ignorenulls=True).over(in_order)
    is_open = (F.col("month") >= F.col("opened")) & F.coalesce(F.col("status").isin(*OPEN_STATES), F.lit(True))
    steps = months.withColumn("status", status).withColumn("is_open", is_open.cast("long"))
    steps = steps.withColumn("step", F.col("is_open") - F.lag("is_open", 1, 0).over(in_order))
    products = attribute_values(history, ["product"])
    steps = (
        steps.join(products, "id", "left")
        .groupBy("product", "month")
        .agg(F.sum((F.col("month") == F.col("opened")).cast("long")).alias("n_opened"), F.sum("step").alias("step"))
    )
    # Months before the first opening hold no open report, so they are left out of the calendar.
    first = opened.agg(F.min("opened").alias("first"))
    last = steps.agg(F.max("month").alias("last"))
    calendar = steps.select("product").distinct().crossJoin(F.broadcast(first)).crossJoin(F.broadcast(last))
    calendar = calendar.select("product", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    filled = calendar.select("product", "month", F.lit(0).cast("long").alias("n_opened"), F.lit(0).cast("long").alias("step"))
    filled = filled.unionByName(steps.join(F.broadcast(first), F.col("month") >= F.col("first")).drop("first"))
    filled = filled.groupBy("product", "month").agg(F.sum("n_opened").alias("n_opened"), F.sum("step").alias("step"))
    so_far = Window.partitionBy("product").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("product", "month", "n_opened", F.sum("step").over(so_far).alias("n_open"))
