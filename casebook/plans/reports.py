"""HTML validation reports per recipient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.grading import ERROR, PASS, WARNING

#: Background colour per status.
STATUS_COLOURS = {PASS: "#d4edda", WARNING: "#fff3cd", ERROR: "#f8d7da"}
#: Section order of the check types in a report.
TYPE_ORDER = ["ROW_COUNT", "ROW_COUNT_GROUPED", "ROW_COUNT_DT_LOAD", "COLUMN_COUNT",
              "DISTINCT_COUNT", "TABLE_COMPARE", "DATA_VALIDATION"]
MESSAGE_LIMIT = 200


def html_escape(col: Column) -> Column:
    """Escape the five HTML-special characters."""
    c = F.regexp_replace(col, "&", "&amp;")
    c = F.regexp_replace(c, "<", "&lt;")
    c = F.regexp_replace(c, ">", "&gt;")
    c = F.regexp_replace(c, '"', "&quot;")
    return F.regexp_replace(c, "'", "&#39;")


def _colour(status: Column) -> Column:
    expr = F.lit("#ffffff")
    for s, colour in STATUS_COLOURS.items():
        expr = F.when(status == s, F.lit(colour)).otherwise(expr)
    return expr


def _cell(col: Column) -> Column:
    return F.concat(F.lit("<td>"), F.coalesce(html_escape(col.cast("string")), F.lit("")), F.lit("</td>"))


def build_reports(results: DataFrame, section: str | None = None, errors_only: bool = False) -> DataFrame:
    """One HTML document per recipient and run date.

    Sections: a summary, the errors, then one table per check type, rows
    coloured by status. Messages are escaped and cut to 200 characters.
    A recipient's rows are gathered with one grouped ``collect_list``;
    they are bounded by that recipient's configured rules, not by data size.
    """
    r = results.filter(F.col("email_address").isNotNull())
    if section:
        r = r.filter(F.col("validation_type") == section)
    if errors_only:
        r = r.filter(F.col("status") == ERROR)
    type_rank = F.coalesce(F.array_position(F.array(*[F.lit(t) for t in TYPE_ORDER]),
                                            F.col("validation_type")), F.lit(len(TYPE_ORDER) + 1))
    msg = F.substring(F.col("message"), 1, MESSAGE_LIMIT)
    row_html = F.concat(
        F.lit('<tr style="background:'), _colour(F.col("status")), F.lit('">'),
        _cell(F.col("table_name")), _cell(F.col("time_load")), _cell(F.coalesce(F.col("column_name"), F.col("group_by_value"))),
        _cell(F.col("count_value")), _cell(F.col("prior_count")), _cell(F.col("pct_change")),
        _cell(F.col("status")), _cell(msg), F.lit("</tr>"))
    rows = r.select(
        "email_address", "run_date", "status", "table_name", "validation_type",
        F.struct(type_rank.alias("t"), F.col("validation_type").alias("type"), F.col("table_name").alias("tb"),
                 F.coalesce(F.col("time_load"), F.lit(-1)).alias("tl"),
                 F.coalesce(F.col("column_name"), F.col("group_by_value"), F.lit("")).alias("c"),
                 row_html.alias("h"), (F.col("status") == ERROR).alias("e")).alias("item"))
    g = rows.groupBy("email_address", "run_date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == PASS).alias("passed"),
        F.count_if(F.col("status") == WARNING).alias("warnings"),
        F.count_if(F.col("status") == ERROR).alias("errors"),
        F.count_distinct("table_name").alias("table_count"),
        F.sort_array(F.collect_list("item")).alias("items"))
    header = ("<tr><th>Table</th><th>Load</th><th>Column / group</th><th>Count</th>"
              "<th>Prior</th><th>Change %</th><th>Status</th><th>Message</th></tr>")
    summary = F.concat(
        F.lit("<h2>Summary</h2><table><tr><th>Total</th><th>Pass</th><th>Warning</th><th>Error</th><th>Tables</th></tr><tr>"),
        _cell(F.col("total")), _cell(F.col("passed")), _cell(F.col("warnings")), _cell(F.col("errors")),
        _cell(F.col("table_count")), F.lit("</tr></table>"))
    errors = F.concat(F.lit("<h2>Errors</h2><table>" + header),
                      F.array_join(F.transform(F.filter(F.col("items"), lambda x: x["e"]), lambda x: x["h"]), ""),
                      F.lit("</table>"))
    sections = F.array_join(F.transform(
        F.array(*[F.lit(t) for t in TYPE_ORDER]),
        lambda t: F.when(F.exists(F.col("items"), lambda x: x["type"] == t), F.concat(
            F.lit("<h2>"), t, F.lit("</h2><table>" + header),
            F.array_join(F.transform(F.filter(F.col("items"), lambda x: x["type"] == t), lambda x: x["h"]), ""),
            F.lit("</table>")))), "")
    html = F.concat(F.lit("<html><body><h1>Validation report "), F.date_format("run_date", "yyyy-MM-dd"),
                    F.lit("</h1>"), summary, errors, sections, F.lit("</body></html>"))
    return g.select(
        F.xxhash64("email_address", "run_date").alias("report_id"),
        "email_address", "run_date", F.col("table_count").cast("long").alias("table_count"),
        html.alias("html_content"), F.col("run_date").alias("created_date"))
