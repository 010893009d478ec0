"""Sheet rows of payment workbooks: header detection and one unified layout.

A workbook arrives as rows of ``cells array<struct<text, num>>`` per
``(source_id, sheet_idx, row_idx)``. Header detection reads only the top
rows of each sheet; projection onto the twelve ledger fields is a broadcast
join of every row with its file's header (one row per file) followed by
array lookups, so no row ever leaves its scan task except for that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import header_key
from ..tables import bounded_broadcast, broadcast_if_bounded

# Folded header texts and the ledger field each one names.
HEADER_ALIASES = {
    "nome do beneficiario": "name",
    "beneficiario": "name",
    "cpf": "tax_mask",
    "processo judicial": "case_id",
    "valor liquido": "net",
    "valor inss": "social_security",
    "valor irrf": "income_tax",
    "retencao irrf": "income_tax",
    "valor bruto": "gross",
    "comarca": "district",
    "vara": "court_no",
    "vara/nome": "court",
    "varanome": "court",
    "nome da vara": "court",
    "conta judicial": "judicial_account",
    "mes do pagamento": "pay_month",
}

# The unified layout, in output order.
FIELDS = ("name", "tax_mask", "case_id", "net", "social_security", "income_tax", "gross",
          "district", "court_no", "court", "judicial_account", "pay_month")

HEADER_SCAN_ROWS = 20
MIN_HEADER_HITS = 4
REQUIRED_FIELDS = ("name", "case_id")


def _alias_table(spark) -> DataFrame:
    rows = sorted(HEADER_ALIASES.items())
    return spark.createDataFrame(rows, "_key string, field string")


def detect_headers(rows: DataFrame, max_row: int = HEADER_SCAN_ROWS,
                   min_hits: int = MIN_HEADER_HITS) -> DataFrame:
    """The header row of each file and the field of each of its cells.

    A candidate is a row with ``row_idx < max_row`` with at least
    ``min_hits`` text cells whose folded text is an alias, the name and the
    case number among them: letterheads can hold other aliases. Per file the
    candidate with the lowest (sheet_idx, row_idx) wins. ``fields[i]`` is the
    field of cell i, NULL when it names none.
    """
    top = rows.where(F.col("row_idx") < max_row).select(
        "source_id", "sheet_idx", "row_idx", F.size("cells").alias("_width"),
        F.posexplode("cells").alias("_pos", "_cell"))
    keyed = top.where(F.col("_cell.text").isNotNull()).withColumn("_key", header_key(F.col("_cell.text")))
    hits = keyed.join(F.broadcast(_alias_table(rows.sparkSession)), "_key", "inner")
    per_row = hits.groupBy("source_id", "sheet_idx", "row_idx").agg(
        F.count(F.lit(1)).alias("_hits"),
        F.first("_width").alias("_width"),
        F.map_from_entries(F.collect_list(F.struct("_pos", "field"))).alias("_map"),
    ).where((F.col("_hits") >= min_hits) & F.forall(
        F.lit(list(REQUIRED_FIELDS)), lambda field: F.array_contains(F.map_values("_map"), field)))
    best = per_row.groupBy("source_id").agg(
        F.min_by(F.struct("sheet_idx", "row_idx", "_width", "_map"),
                 F.struct("sheet_idx", "row_idx")).alias("h"))
    fields = F.transform(F.sequence(F.lit(0), F.col("h._width") - 1),
                         lambda i: F.element_at(F.col("h._map"), i))
    return best.select(
        "source_id",
        F.col("h.sheet_idx").cast("int").alias("sheet_idx"),
        F.col("h.row_idx").cast("int").alias("header_row"),
        F.when(F.col("h._width") > 0, fields).otherwise(F.array().cast("array<string>")).alias("fields"),
    )


def _field_positions(headers: DataFrame) -> DataFrame:
    """Per header, the cell positions mapped to each field."""
    idx = F.sequence(F.lit(0), F.size("fields") - 1)

    def positions(field: str):
        return F.filter(idx, lambda i: F.get(F.col("fields"), i) == F.lit(field))

    cols = [F.when(F.size("fields") > 0, positions(f)).otherwise(F.array().cast("array<int>"))
            .alias(f"_at_{f}") for f in FIELDS]
    return headers.select("source_id", "sheet_idx", "header_row", *cols)


def unify_layouts(rows: DataFrame, headers: DataFrame | None = None,
                  max_files: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row below its file's header, projected onto the twelve fields.

    Only the header's sheet is read. When several positions map to one
    field, the rightmost position the row reaches wins; positions beyond the
    row and fields the header lacks give NULL. Cells are copied unchanged.
    The header table has one row per file, so it is broadcast when
    ``max_files`` (the size of the manifest the rows come from) bounds it, or
    else after counting it. ``keep`` names further columns of ``rows`` to pass on.
    """
    if headers is None:
        headers = detect_headers(rows)
    positions = _field_positions(headers)
    at = bounded_broadcast(positions) if max_files is None else broadcast_if_bounded(positions, max_files)
    body = rows.join(at, ["source_id", "sheet_idx"], "inner").where(F.col("row_idx") > F.col("header_row"))
    width = F.size("cells")
    picks = []
    for f in FIELDS:
        reached = F.array_max(F.filter(F.col(f"_at_{f}"), lambda i: i < width))
        picks.append(F.get(F.col("cells"), reached).alias(f))
    return body.select("source_id", "sheet_idx", "row_idx", *keep, *picks)
