"""From landed listing pages to parsed incidents.

After tokenizing (``sources.html_rows``), each page is one row holding the
array of its table rows.  The page grammar runs as higher-order functions on
that array, inside the task that tokenized the page: choosing the main table,
labelling rows, and attaching detail rows to their header need no shuffle,
because a page never spans two rows of the frame.

Row grammar of the main table:

* ``header``: exactly four cells and the first parses as a day-first time.
* ``detail``: three or four cells, all but the last blank.  A detail row
  whose last cell is blank too adds nothing but does not end a run.
* ``other``: anything else; it ends the run of detail rows, and details
  after it belong to no incident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meldkamer.functions.text import strip_text
from meldkamer.functions.timeparse import parse_stripped_timestamp
from meldkamer.sources.html_rows import page_rows

PAGE_COLUMNS = ("run_id", "page_no", "fetched_at")


def input_pages(listing_pages: DataFrame) -> DataFrame:
    """Pages worth parsing: served with status 200 and carrying HTML."""
    return listing_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def tokenize_pages(listing_pages: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Input pages as ``(run_id, page_no, fetched_at, http_status, rows)``, copies once.

    Identical copies of a page share ``(run_id, page_no)``.  They are dropped
    after tokenizing, so the shuffle moves cell text rather than markup, and
    the map-side partial aggregate keeps one copy per task before it.
    Streaming jobs pass ``drop_copies=False`` and deduplicate in their own
    stateful step.
    """
    tokenized = page_rows(input_pages(listing_pages))
    return tokenized.dropDuplicates(["run_id", "page_no"]) if drop_copies else tokenized


def _clean_rows(rows: Column) -> Column:
    return F.transform(
        rows, lambda r: r.withField("cells", F.transform(r["cells"], strip_text))
    )


# The lambdas below refer only to their own arguments, never to another column
# of the row: Catalyst inlines array columns into expressions that use them,
# and an outer reference inside a lambda would be re-evaluated per element.


def _main_table_rows(rows: Column) -> Column:
    """Rows of the first table that holds a four-cell row with a classed cell."""
    candidates = F.filter(rows, lambda r: (F.size(r["cells"]) == 4) & r["has_class"])
    main_idx = F.array_min(F.transform(candidates, lambda r: r["table_idx"]))
    paired = F.arrays_zip(rows.alias("r"), F.array_repeat(main_idx, F.size(rows)).alias("m"))
    return F.transform(
        F.filter(paired, lambda z: z["r"]["table_idx"] == z["m"]), lambda z: z["r"]
    )


def _row_kind(r: Column) -> Column:
    cells = r["cells"]
    n = F.size(cells)
    first_blank = F.forall(F.slice(cells, 1, F.greatest(n - 1, F.lit(0))), lambda c: c == "")
    return (
        F.when(r["ts"].isNotNull(), F.lit("header"))
        .when(((n == 3) | (n == 4)) & first_blank, F.lit("detail"))
        .otherwise(F.lit("other"))
    )


def _classified(main: Column) -> Column:
    with_ts = F.transform(
        main,
        lambda r: r.withField(
            "ts",
            F.when(F.size(r["cells"]) == 4, parse_stripped_timestamp(F.get(r["cells"], 0))),
        ),
    )
    return F.transform(with_ts, lambda r: r.withField("kind", _row_kind(r)))


def _last_cell(r: Column) -> Column:
    return F.element_at(r["cells"], -1)


INCIDENT_TYPE = (
    "struct<row_idx:int,raw_timestamp:string,timestamp:timestamp_ntz,service_type:string,"
    "region:string,message:string,details:array<string>>"
)


def _incidents(main: Column) -> Column:
    """One struct per header row, with the detail lines of the run below it.

    A single left-to-right pass: a header opens an incident, a non-blank
    detail row adds its last cell to the open incident, an ``other`` row
    closes it.
    """

    def step(acc: Column, r: Column) -> Column:
        cells = r["cells"]
        incs = acc["incs"]
        opened = F.struct(
            r["row_idx"].alias("row_idx"),
            F.get(cells, 0).alias("raw_timestamp"),
            r["ts"].alias("timestamp"),
            F.get(cells, 1).alias("service_type"),
            F.get(cells, 2).alias("region"),
            F.get(cells, 3).alias("message"),
            F.array().cast("array<string>").alias("details"),
        )
        last = F.element_at(incs, -1)
        grown = F.concat(
            F.slice(incs, 1, F.size(incs) - 1),
            F.array(last.withField("details", F.concat(last["details"], F.array(_last_cell(r))))),
        )
        kind = r["kind"]
        return (
            F.when(kind == "header", F.struct(F.concat(incs, F.array(opened)).alias("incs"), F.lit(True).alias("open")))
            .when(
                (kind == "detail") & acc["open"] & (_last_cell(r) != ""),
                F.struct(grown.alias("incs"), F.lit(True).alias("open")),
            )
            .when(kind == "detail", acc)
            .otherwise(F.struct(incs.alias("incs"), F.lit(False).alias("open")))
        )

    start = F.struct(
        F.array().cast(f"array<{INCIDENT_TYPE}>").alias("incs"), F.lit(False).alias("open")
    )
    return F.aggregate(main, start, step, lambda acc: acc["incs"])


def _orphan_details(main: Column) -> Column:
    """Non-blank detail rows not owned by a header: one left-to-right pass."""

    def step(acc: Column, r: Column) -> Column:
        kind = r["kind"]
        line = _last_cell(r)
        orphan = F.struct(r["row_idx"].alias("row_idx"), line.alias("line"))
        return (
            F.when(kind == "header", F.struct(acc["lost"].alias("lost"), F.lit(True).alias("owned")))
            .when(
                (kind == "detail") & ~acc["owned"] & (line != ""),
                F.struct(F.concat(acc["lost"], F.array(orphan)).alias("lost"), F.lit(False).alias("owned")),
            )
            .when(kind == "detail", acc)
            .otherwise(F.struct(acc["lost"].alias("lost"), F.lit(False).alias("owned")))
        )

    start = F.struct(
        F.array().cast("array<struct<row_idx:int,line:string>>").alias("lost"), F.lit(False).alias("owned")
    )
    return F.aggregate(main, start, step, lambda acc: acc["lost"])


def parse_pages(listing_pages: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Per input page: raw rows, classified main-table rows, and parsed incidents.

    ``main`` and ``incidents`` are computed from the tokenized array in the same
    task; select only the columns a job needs so the others are pruned.
    """
    tokenized = tokenize_pages(listing_pages, drop_copies)
    # Cell counts and classes do not change when cells are stripped, so the
    # main table is chosen on the raw rows and only its rows are cleaned.
    main = _classified(_clean_rows(_main_table_rows(F.col("rows"))))
    has_table = F.exists("rows", lambda r: (F.size(r["cells"]) == 4) & r["has_class"])
    staged = tokenized.withColumn("main", main).withColumn("has_table", has_table)
    return staged.withColumn("incidents", _incidents(F.col("main")))


def _explode_rows(pages: DataFrame, column: str) -> DataFrame:
    # explode_outer keeps Catalyst from copying the array expression into an
    # inferred "non-empty" filter, which would evaluate the page grammar twice.
    return (
        pages.select(*PAGE_COLUMNS, F.explode_outer(column).alias("r"))
        .where(F.col("r").isNotNull())
        .select(*PAGE_COLUMNS, "r.*")
    )


def extract_table_rows(listing_pages: DataFrame) -> DataFrame:
    """One row per (page, table, row) with raw cell texts and the class flag."""
    return _explode_rows(tokenize_pages(listing_pages), "rows").select(
        *PAGE_COLUMNS, "table_idx", "row_idx", "cells", "has_class"
    )


def clean_cell_text(listing_pages: DataFrame) -> DataFrame:
    """The extracted rows with every cell stripped of outer white space."""
    tokenized = tokenize_pages(listing_pages).withColumn("clean", _clean_rows(F.col("rows")))
    return _explode_rows(tokenized, "clean").select(
        *PAGE_COLUMNS, "table_idx", "row_idx", "cells", "has_class"
    )


def select_main_table(parsed: DataFrame) -> DataFrame:
    """Rows of each page's main table, cleaned, unchanged otherwise."""
    return _explode_rows(parsed, "main").select(
        *PAGE_COLUMNS, "table_idx", "row_idx", "cells", "has_class"
    )


def classify_rows(parsed: DataFrame) -> DataFrame:
    """Main-table rows labelled ``header``, ``detail`` or ``other``."""
    return _explode_rows(parsed, "main").select("run_id", "page_no", "row_idx", "cells", "kind")


def assemble_incidents(parsed: DataFrame) -> DataFrame:
    """One parsed incident per header row of every page."""
    return _explode_rows(parsed, "incidents").select(
        *PAGE_COLUMNS,
        "row_idx",
        "raw_timestamp",
        "timestamp",
        "service_type",
        "region",
        "message",
        "details",
    )


def rejected_header_rows(parsed: DataFrame) -> DataFrame:
    """Four-cell main-table rows labelled ``other``: headers with a bad or blank time."""
    rows = _explode_rows(parsed, "main").where((F.size("cells") == 4) & (F.col("kind") == "other"))
    return rows.select(
        "run_id",
        "page_no",
        "row_idx",
        F.get("cells", 0).alias("time_text"),
        F.get("cells", 1).alias("service_type"),
        F.get("cells", 2).alias("region"),
        F.get("cells", 3).alias("message"),
    )


def lost_detail_rows(parsed: DataFrame) -> DataFrame:
    """Non-blank detail rows that no header owns (page top, or after an ``other`` row)."""
    return (
        parsed.select("run_id", "page_no", F.explode_outer(_orphan_details(F.col("main"))).alias("r"))
        .where(F.col("r").isNotNull())
        .select("run_id", "page_no", "r.row_idx", "r.line")
    )


SHORT_PAGE_SIZE = 30


def page_summary(parsed: DataFrame) -> DataFrame:
    """Per input page: whether a main table was found, incident count, oldest incident."""
    return parsed.select(
        *PAGE_COLUMNS,
        "has_table",
        F.size("incidents").cast("bigint").alias("n_incidents"),
        F.array_min(F.transform("incidents", lambda x: x["timestamp"])).alias("oldest"),
    )


def flag_short_pages(summary: DataFrame) -> DataFrame:
    """Pages without a usable table, and first pages with fewer than 30 incidents."""
    problem = F.when(~F.col("has_table"), F.lit("no_table")).when(
        (F.col("page_no") == 1) & (F.col("n_incidents") < SHORT_PAGE_SIZE), F.lit("short_first_page")
    )
    return (
        summary.select(
            "run_id",
            "page_no",
            F.when(F.col("has_table"), F.col("n_incidents")).otherwise(F.lit(0)).cast("bigint").alias("n_incidents"),
            problem.alias("problem"),
        )
        .where(F.col("problem").isNotNull())
    )


def short_pages(parsed: DataFrame) -> DataFrame:
    return flag_short_pages(page_summary(parsed))
