"""Personal data in texts: known forms, and identifiers found by the words before them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.
They are also seeds: the two words before a seed form a pattern, and other identifiers (runs
of characters with at least five digits) after the same words are instances of the pattern.
Patterns and instances score each other in rounds.  A pattern's confidence for a kind is the
mean score of its distinct values; a new instance takes the confidence of its best pattern.
Patterns of high confidence and enough support mark their unseen instances as personal data,
and these instances support further patterns like seeds do.

Everything runs as DataFrame expressions.  Positions are code points: the
lengths of the matches and of the gaps between them are summed up.  Equal texts are searched as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.rows import stored, text_digest, whole_text
from ratewise.session import ensure_checkpoint_dir

# Possessive repeats and starts bound to the beginning of a run keep the search linear in the text.
_MAIL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A run of letters, digits and joining marks with at least five digits.
IDENTIFIER = r"(?<![A-Za-z0-9@._+-])(?=(?:[A-Za-z@._+-]*+[0-9]){5})[A-Za-z0-9@._+-]++"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
KINDS = list(PATTERNS)
#: Confidences that differ by less are equal.
TOLERANCE = 1e-6


def _is_valid() -> Column:
    """Whether a match of a known form passes the form's check."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    kind = F.col("kind")
    return (F.when(kind == "ip", F.col("value").rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"))
            .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(kind == "email"))


def _matches(texts: DataFrame) -> DataFrame:
    """``text_sha256, kind, start, end, value, context`` of all matches of all patterns."""
    def found(kind: str, pattern: str) -> Column:
        both = F.arrays_zip(F.split("text", pattern).alias("gap"),
                            F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value"))
        return F.transform(both, lambda match, number: F.struct(
            F.lit(kind).alias("kind"), number.alias("number"), match["gap"].alias("gap"), match["value"].alias("value")))

    every = F.flatten(F.array(*[found(k, p) for k, p in (PATTERNS | {"identifier": IDENTIFIER}).items()]))
    # Read backwards, a gap begins with the two words before the match, however long they are.
    context = F.reverse(F.regexp_extract(F.reverse("gap"), r"^\s*+(\S++\s++\S++)", 1))
    rows = (texts.select("text_sha256", F.inline(every)).filter("value IS NOT NULL")
            .select("text_sha256", "kind", "number", F.length("gap").alias("gap"), "value", F.lower(context).alias("context")).distinct())
    so_far = Window.partitionBy("text_sha256", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
            .select("text_sha256", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", "context"))


def _apart(matches: DataFrame) -> DataFrame:
    """Identifiers that overlap no known form in their text."""
    known = F.col("kind") != "identifier"
    order = Window.partitionBy("text_sha256").orderBy("start", ~known)
    before = F.max(F.when(known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(known, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    return (matches.withColumns({"before": before, "after": after})
            .filter(~known & (F.coalesce("before", "start") <= F.col("start"))
                    & (F.coalesce("after", "end") >= F.col("end"))).drop("before", "after"))


def learn_contexts(seeds: DataFrame, unseen: DataFrame, min_support: int = 3, min_confidence: float = 0.8) -> DataFrame:
    """``context, kind, confidence`` of the patterns that mark personal data.

    ``seeds`` has ``context, value, kind``; ``unseen`` has ``context, value``.  Rounds of
    scoring go on until no pattern is added and no confidence rises.  ``min_support`` counts a
    pattern's distinct values that are seeds of the kind or were found by other patterns, anew
    in every round.  Only contexts with fewer values of any sort are left out from the start.
    """
    places = seeds.select("context", "value").union(unseen.select("context", "value")).filter("context != ''").distinct()
    sizes = places.groupBy("context").agg(F.count(F.lit(1)).alias("values")).filter(F.col("values") >= min_support)
    places = places.join(sizes, "context").checkpoint()
    certain = seeds.select("value", "kind").distinct().withColumn("score", F.lit(1.0)).checkpoint()

    def rated(places: DataFrame, scores: DataFrame) -> DataFrame:
        return places.join(scores, "value").groupBy("context", "values", "kind").agg(
            F.count(F.lit(1)).alias("support"), F.sum("score").alias("total"))

    from_seeds = rated(places, certain).checkpoint()
    others = places.join(certain.select("value").distinct(), "value", "left_anti").checkpoint()
    support, before = from_seeds, 0.0
    while True:
        patterns = (support.groupBy("context", "values", "kind").agg(F.sum("support").alias("support"), F.sum("total").alias("total"))
                    .filter(F.col("support") >= min_support)
                    .select("context", "kind", (F.col("total") / F.col("values")).alias("confidence"))
                    .filter(F.col("confidence") >= min_confidence - TOLERANCE).checkpoint())
        # Patterns are never lost and confidences never fall, so an unchanged sum means that none has changed.
        total = patterns.agg(F.sum("confidence")).first()[0] or 0.0
        if total - before <= TOLERANCE:
            return patterns
        found = others.join(patterns, "context").groupBy("value", "kind").agg(F.max("confidence").alias("score"))
        support, before = from_seeds.union(rated(others, found)), total


def personal_spans(docs: DataFrame, text_column: str = "text", min_support: int = 3,
                   min_confidence: float = 0.8) -> DataFrame:
    """``text_sha256, kind, start, end, known`` of all personal data in the distinct texts.

    ``known`` tells spans found by their form from those found by the words before them,
    which never overlap the former.  ``end`` is exclusive.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = (docs.select(text_digest(text_column).alias("text_sha256"), whole_text(text_column).alias("text"))
             .filter(F.col("text").rlike("[0-9@]")))  # every match has one of them
    matches = _matches(texts).filter((F.col("kind") == "identifier") | _is_valid()).checkpoint()
    seeds, unseen = matches.filter("kind != 'identifier'"), _apart(matches).drop("kind").checkpoint()
    patterns = learn_contexts(seeds, unseen, min_support, min_confidence)
    best = patterns.groupBy("context").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    found = unseen.join(best, "context")
    span = ["text_sha256", "kind", "start", "end"]
    return (seeds.select(*span, F.lit(True).alias("known")).union(found.select(*span, F.lit(False).alias("known"))))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_support: int = 3,
                  min_confidence: float = 0.8) -> DataFrame:
    """Per row of ``docs``: the number of known spans of each kind, their digest and all spans.

    Spans read ``kind:start:end``, in order of kind and start, joined by commas.  The digest
    is the SHA-256 of the known ones.  Null and empty texts have no spans.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "end", F.concat_ws(":", "kind", "start", "end").alias("label"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: s["label"]), ",")

    spans = personal_spans(docs, text_column, min_support, min_confidence)
    per_text = spans.groupBy("text_sha256").agg(
        *[F.count_if(F.col("known") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        listed(F.collect_list(F.when(F.col("known"), span))).alias("known"), listed(F.collect_list(span)).alias("spans"))
    rows = docs.select(F.col(id_column).alias("doc_id"), text_digest(text_column).alias("text_sha256"))
    nothing = F.lit("")
    return rows.join(stored(per_text, "personal-spans"), "text_sha256", "left").select(
        F.col("doc_id").alias(id_column), *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("known", nothing), 256).alias("base_sha256"), F.coalesce("spans", nothing).alias("spans"))
