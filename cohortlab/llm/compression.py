"""Zstandard as a classifier: text compresses best with a dictionary of its own kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's text modulo ``divisor``: a fixed split of documents into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def compressor(content: bytes, strategy: str, min_match: int = 4):
    """A compressor for short windows whose raw-content dictionary is ``content``."""
    import zstandard as zs

    parameters = zs.ZstdCompressionParameters(
        window_log=20, hash_log=17, chain_log=17, search_log=4, min_match=min_match, target_length=32,
        strategy=getattr(zs, f"STRATEGY_{strategy}"), write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary = zs.ZstdCompressionDict(content, dict_type=zs.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zs.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: dict | int, excerpt: int | None = None) -> tuple[dict, dict]:
    """Texts of each label for fitting, and how many documents each label has.

    ``labels`` holds ``doc_id, label``.  At most about ``most`` documents of a
    label (a number, or one for each label) are drawn by a hash of their id,
    and come to the driver whole or, if ``excerpt`` is given, as so many
    characters from a drawn place anywhere in the text.  Only the drawn ids are
    joined to the texts.  Null labels and null texts are left out.
    """
    labels = labels.where("label is not null and doc_id is not null")
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not sizes:
        return {}, {}
    share = {k: (most[k] if isinstance(most, dict) else most) / n for k, n in sizes.items()}
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(71)), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.create_map(*[F.lit(x) for k, p in share.items() for x in (k, float(p))])
    drawn = labels.where(draw < wanted[F.col("label")]).select("doc_id", "label")
    text = F.col("text")
    if excerpt:
        places = F.greatest(F.length(text) - excerpt, F.lit(0)) + 1
        text = F.substring(text, (F.pmod(F.xxhash64("doc_id", F.lit(72)), places) + 1).cast("int"), F.lit(excerpt))
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "label", text.alias("text")).collect())
    texts: dict = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["text"])):
        texts.setdefault(row["label"], []).append(row["text"])
    return texts, sizes
