"""Find and mask personal data with Spark SQL functions only.

Emails, IP addresses, card and phone numbers have patterns and checks that
decide.  For other tokens that may identify someone, such as passwords and
access keys, nobody has labels.  Labelers vote instead: one on the token's
pattern, one on a gazetteer of words before it, one on the marks around it.
Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is, and the resulting probabilities train a classifier
on the shape and context of a token, which makes the final choice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.spans import blocks_of, cut, join_spans

SPAN = "array<struct<start:int,end:int,kind:string>>"
# A match starts at the start of its run of characters, or where the match before
# it ended; possessive repeats keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone", "secret")
TOKEN = r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{8,}+"
# Words that announce a credential or a personal number.
GAZETTEER = ("password", "passwd", "pwd", "token", "secret", "key", "login", "pin", "passport", "account", "iban", "ssn", "license", "user")
CONTEXT_CHARS = 24
BLOCK = 128  # matches gathered in one array


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weighed(i):
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def _fold(pairs: Column, seen, kept, none: Column) -> Column:
    """``seen(start, end, pair)`` of every pair of a match and the text before it for which ``kept(match)`` holds.

    Appending to an array copies it, so matches are gathered in blocks and the blocks
    in a list: the time grows with the number of matches, not with its square.
    """
    def step(acc, p):
        start = acc["at"] + F.length(p["before"])
        end = start + F.length(F.coalesce(p["match"], F.lit("")))
        return F.struct(end.alias("at"), F.when(p["match"].isNotNull() & kept(p["match"]), F.concat(acc["found"], F.array(seen(start, end, p))))
                        .otherwise(acc["found"]).alias("found"))

    def block(acc, part):
        inner = F.aggregate(part, F.struct(acc["at"].alias("at"), none.alias("found")), step)
        # An array of one lets the block's result be named, and so be worked out once.
        return F.transform(F.array(inner), lambda b: F.struct(b["at"].alias("at"), F.concat(acc["found"], F.array(b["found"])).alias("found")))[0]

    blocks = F.transform(F.array(pairs), lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")), lambda i: F.slice(all_, i * BLOCK + 1, BLOCK)))[0]
    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array(none).alias("found")), block, lambda acc: F.flatten(acc["found"]))


def _matches(text: Column, pattern: str, kind: str, valid, sign: str) -> Column:
    """Spans of leftmost matches for which ``valid`` holds; texts without ``sign`` aren't searched."""
    none = F.array().cast(SPAN)
    pairs = F.arrays_zip(F.split(text, pattern).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    span = lambda start, end, p: F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
    return F.when(text.rlike(sign), _fold(pairs, span, valid, none)).otherwise(none)


def base_spans(text: Column) -> dict[str, Column]:
    """Checked spans of each kind, in order; offsets count characters and ends are exclusive."""
    length = lambda v: F.length(_digits(v))
    return {
        "email": _matches(text, EMAIL, "email", lambda v: F.lit(True), "@"),
        "ip": _matches(text, IP, "ip", lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), r"\.[0-9]"),
        "card": _matches(text, CARD, "card", lambda v: F.when(length(v).between(16, 19), _luhn(_digits(v))).otherwise(False), "[0-9]"),
        "phone": _matches(text, PHONE, "phone", lambda v: length(v).between(8, 15), r"\+[0-9]"),
    }


def _candidates(text: Column) -> Column:
    """Long tokens with digits, with the text just before them: ``start, end, votes, traits``."""
    none = F.array().cast("array<struct<start:int,end:int,votes:string,traits:string>>")
    pairs = F.arrays_zip(F.split(text, TOKEN).alias("before"), F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)).alias("match"))

    def seen(start, end, p):
        before, token = F.lower(F.right(p["before"], F.lit(CONTEXT_CHARS))), p["match"]
        # Each labeler says yes, no or nothing.
        by_pattern = F.when(token.rlike(r"^(?:[0-9a-f]{16,}|[A-Z0-9]{16,})$"), "y").when(token.rlike("^[A-Za-z][a-z]*[0-9]{1,4}$"), "n").otherwise("-")
        by_word = F.when(before.rlike(rf"\b(?:{'|'.join(GAZETTEER)})\W*$"), "y").otherwise("-")
        by_mark = F.when(before.rlike(r"[=:]\s*[\"']?$"), "y").when(before.rlike(r"[\w,.]\s$"), "n").otherwise("-")
        size = F.least(F.floor(F.length(token) / 8), F.lit(5)).cast("string")
        mix = F.concat(*[F.when(token.rlike(c), s).otherwise("") for c, s in (("[A-Z]", "U"), ("[a-z]", "l"), ("[0-9].*[0-9].*[0-9]", "d"))])
        return F.struct(start.alias("start"), end.alias("end"), F.concat(by_pattern, by_word, by_mark).alias("votes"),
                        F.concat_ws("/", size, mix, by_mark).alias("traits"))

    return F.when(text.rlike("[0-9]"), _fold(pairs, seen, lambda match: F.lit(True), none)).otherwise(none)


def estimate_votes(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a token with each vote pattern is personal, by expectation-maximisation.

    The votes of a labeler depend on the truth alone.  A labeler's yes starts
    out as right more often than not, which settles which class is which.
    """
    yes = {v: (v.count("y") + 0.5) / (len(v) - v.count("-") + 1) for v in patterns}
    for _ in range(rounds):
        total = {c: sum(n * (yes[v] if c else 1 - yes[v]) for v, n in patterns.items()) for c in (0, 1)}
        rates: dict = {}
        for v, n in patterns.items():
            for i, vote in enumerate(v):
                for c in (0, 1):
                    rates[i, vote, c] = rates.get((i, vote, c), 0) + n * (yes[v] if c else 1 - yes[v])
        for v in patterns:
            odds = math.log((total[1] + 1) / (total[0] + 1)) + sum(
                math.log((rates[i, vote, 1] + 1) / (total[1] + 3)) - math.log((rates[i, vote, 0] + 1) / (total[0] + 3)) for i, vote in enumerate(v))
            yes[v] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return yes


def learn_secrets(docs: DataFrame) -> list[str]:
    """Traits of tokens that the final classifier takes for personal.

    All documents are counted.  Votes and traits have a few hundred
    combinations, whatever the size of the corpus, so their counts fit the driver.
    """
    seen = docs.where(F.col("text").rlike("[0-9]")).select(F.explode(_candidates(F.col("text"))).alias("c"))
    rows = seen.groupBy("c.votes", "c.traits").count().collect()
    patterns: dict[str, int] = {}
    for r in rows:
        patterns[r["votes"]] = patterns.get(r["votes"], 0) + r["count"]
    yes = estimate_votes(patterns)
    weights: dict = {}
    totals = [1.0, 1.0]
    for r in rows:
        for c, share in enumerate((1 - yes[r["votes"]], yes[r["votes"]])):
            totals[c] += r["count"] * share
            for i, trait in enumerate(r["traits"].split("/")):
                weights[i, trait, c] = weights.get((i, trait, c), 0.1) + r["count"] * share

    def odds(traits: str) -> float:
        return math.log(totals[1] / totals[0]) + sum(
            math.log(weights[i, t, 1] / totals[1]) - math.log(weights[i, t, 0] / totals[0]) for i, t in enumerate(traits.split("/")))

    return sorted({r["traits"] for r in rows if odds(r["traits"]) > 0})


def find_personal_data(docs: DataFrame, traits: list[str] | None = None) -> DataFrame:
    """``docs`` with ``spans``: checked spans by kind, then secrets, each by start.

    ``traits`` comes from ``learn_secrets``; it is fitted to ``docs`` if null.
    Tokens that touch a checked span aren't added.  Null and empty texts have
    no spans; a column named ``spans`` is replaced.
    """
    traits = learn_secrets(docs) if traits is None else traits
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumn("spans", F.concat(*base_spans(text).values()))
    if not traits:
        return found
    own = F.filter(_candidates(text), lambda c: c["traits"].isin(traits) & ~F.exists(
        "spans", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    secret = F.transform(own, lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), F.lit("secret").alias("kind")))
    return found.withColumn("spans", F.concat("spans", secret))


def mask_personal_data(found: DataFrame) -> DataFrame:
    """Replace each span of ``text`` by its kind, as in ``<EMAIL>``, and drop ``spans``; overlapping spans become one."""
    joined = join_spans(F.array_sort("spans"))
    pieces = F.transform("_spans", lambda s, i: F.concat(
        cut(F.col("_blocks"), F.when(i > 0, F.get("_spans", i - 1)["end"]).otherwise(0), s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))
    tail = cut(F.col("_blocks"), F.element_at("_spans", -1)["end"], F.length("text"))
    some = F.size("spans") > 0
    return (found.withColumn("_spans", F.when(some, joined)).withColumn("_blocks", F.when(some, blocks_of(F.col("text"))))
            .withColumn("text", F.when(some, F.concat(F.array_join(pieces, ""), tail)).otherwise(F.col("text")))
            .drop("spans", "_spans", "_blocks"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_personal_data(docs).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(written(of(*KINDS[:4])), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
