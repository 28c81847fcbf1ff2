"""Table definitions for a corpus directory."""

from quarterbook.schemas import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
