"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """A third of all documents, chosen by the checksum of their id, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """At most ``per_label`` whole texts of each label, the least by their id's hash: (text, label).

    ``labels`` has one row with ``doc_id`` and ``label`` for each labelled
    document; there must be few distinct labels. Only ids are ranked, so no
    other text is moved.
    """
    labels = labels.select("doc_id", "label").where("doc_id is not null and label is not null")
    place = F.xxhash64("doc_id")
    # Each label's ids are ranked by a limit, not by a window over all of them.
    chosen = None
    for row in labels.select("label").distinct().orderBy("label").collect():
        some = labels.where(F.col("label") == row["label"]).orderBy(place, "doc_id").limit(per_label)
        chosen = some if chosen is None else chosen.unionByName(some)
    if chosen is None:
        return []
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").collect()
    return [(row["text"], row["label"]) for row in sorted(rows, key=lambda row: row["doc_id"])]
