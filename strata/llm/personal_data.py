"""Find and redact personal data with patterns and boosted trees, in SQL only.

Four kinds are found: e-mail addresses, IP addresses, payment cards and phone
numbers.  Strict patterns with checks (number range, Luhn, digit count) give
the base spans, which always stand.  Besides, generous patterns propose
look-alikes, which may overlap.  Gradient-boosted trees, trained by whether the
strict rules confirm a proposal, judge its format and context; per kind, the
threshold with the wanted precision on proposals not trained on decides which
are added.  All proposals count: half train the trees and half set the
thresholds, as numbers of proposals per format, which are few.

The trees are written out as SQL expressions over arrays of spans, so a text is
read once, in one task, without a shuffle and without Python.  Patterns use
possessive repetition, which keeps matching linear and free of deep recursion
on very long words and digit runs.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.materialize import store

KINDS = ("email", "ip", "card", "phone")
# Each number or name starts where its run of characters does, or right after
# the previous match (\G), as a leftmost search would have it.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENEROUS = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[a-z0-9-]++"
             r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]++)*+",
    "ip": r"(?<![0-9.])[0-9]++(?:[.,:][0-9]++){3,}+",
    "card": r"(?<![0-9])[0-9](?:[ ./-]{0,2}[0-9]){11,}+",
    "phone": r"(?<![0-9])[+(]?+[0-9](?:[ ()./-]{0,3}[0-9]){6,}+",
}
PRECISION = 0.75
TREES, DEPTH = 12, 3
_SPAN = "array<struct<s:int,e:int,k:int,m:string,l:string>>"
# Format and context of a proposal x: its kind's number x.k, its text x.m and the
# text before it x.l.  What the strict rules insist on (a plus or at sign, the
# Luhn digit) is left out, so that look-alikes without it can be recognised.
FEATURES = {
    "kind": "x.k",
    "length": "char_length(x.m)",
    "digits": "char_length(regexp_replace(x.m, '[^0-9]', ''))",
    "separators": "char_length(regexp_replace(x.m, '[A-Za-z0-9]', ''))",
    "dots": "char_length(regexp_replace(x.m, '[^.]', ''))",
    "letters": "char_length(regexp_replace(x.m, '[^A-Za-z]', ''))",
    "first_run": "char_length(regexp_extract(x.m, '^[+(]?([0-9]*)', 1))",
    "after_space": "cast(x.l rlike '(^|[ \\n\\t])$' as int)",
    "named": "cast(lower(x.l) rlike '(mail|phone|tel|fax|call|mobile|card|visa|host|address|contact)' as int)",
}


def _marked(text: Column, kind: str, pattern: str) -> Column:
    """Matches of ``pattern`` as spans: start, end (code points), kind, text and the text before."""
    parts = F.split(F.regexp_replace(text, F.lit(pattern), F.lit("\x01$0\x01")), "\x01", -1)
    start = F.expr(f"named_struct('at', 0, 'inside', false, 'before', '', 'out', cast(array() as {_SPAN}))")

    def step(a: Column, part: Column) -> Column:
        end = a["at"] + F.char_length(part)
        span = F.struct(a["at"].alias("s"), end.alias("e"), F.lit(KINDS.index(kind)).alias("k"), part.alias("m"),
                        F.substring(a["before"], -24, 24).alias("l"))
        return F.struct(end.alias("at"), (~a["inside"]).alias("inside"), part.alias("before"),
                        F.when(a["inside"], F.array_append(a["out"], span)).otherwise(a["out"]).alias("out"))

    # Most texts lack what every match holds; they are not searched.
    lower = F.lower(text)
    hint = (lower.contains("@") | lower.contains("at)") | lower.contains("at]") if kind == "email"
            else text.rlike("[0-9]"))
    return F.when(hint, F.aggregate(parts, start, step, lambda a: a["out"])).otherwise(F.expr(f"cast(array() as {_SPAN})"))


def _valid(kind: str, x: Column) -> Column:
    """The strict rule's check of a match."""
    digits = F.regexp_replace(x["m"], "[^0-9]", "")
    count = F.char_length(digits)
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return x["m"].rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "phone":
        return count.between(8, 15)

    def luhn(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(at % 2 == 0, twice).otherwise(digit)

    return F.when(count.between(16, 19),
                  F.aggregate(F.sequence(F.lit(1), count), F.lit(0), luhn) % 10 == 0).otherwise(False)


def _overlaps(spans: Column, x: Column) -> Column:
    return F.exists(spans, lambda b: (b["s"] < x["e"]) & (x["s"] < b["e"]))


def find_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the confirmed and the proposed spans of each kind as arrays."""
    # The mark is taken out of the text first; its stand-in belongs to no pattern.
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), "\x01", "\x02")
    matches = docs.withColumn("_text", text).select("*", *[
        _marked(F.col("_text"), k, STRICT[k]).alias(f"_strict_{k}") for k in KINDS], *[
        _marked(F.col("_text"), k, GENEROUS[k]).alias(f"_generous_{k}") for k in KINDS])
    based = matches.withColumns({f"_base_{k}": F.filter(f"_strict_{k}", partial(_valid, k)) for k in KINDS})
    return based.drop("_text", *[f"_strict_{k}" for k in KINDS])


def _tree_sql(node, features: dict[str, str]) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        return f"{node.prediction()!r}D"
    split = node.split()
    value = list(features.values())[split.featureIndex()]
    return (f"if({value} <= {split.threshold()!r}D, {_tree_sql(node.leftChild(), features)}, "
            f"{_tree_sql(node.rightChild(), features)})")


def _labelled(kind: str, x: Column) -> Column:
    return F.struct(x.alias("x"), _overlaps(F.col(f"_base_{kind}"), x).alias("confirmed"))


def _train(spans: DataFrame) -> tuple[str, dict[str, float]]:
    """The trees' score of a proposal ``x`` as SQL, and the least score accepted per kind.

    A kind is missing when no threshold reaches the wanted precision; all are
    when there is too little of either class to train and calibrate on.  A proposal
    that copies of a text repeat counts once.
    """
    confirmed = F.concat(*[F.transform(f"_generous_{k}", partial(_labelled, k)) for k in KINDS])
    proposals = spans.select(F.explode(confirmed).alias("p")).select("p.x", "p.confirmed").select(
        F.xxhash64("x").alias("proposal"), F.col("confirmed").cast("double").alias("label"),
        *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]).distinct()
    table = store(proposals.groupBy("label", (F.col("proposal") % 2 == 0).alias("training"), *FEATURES).agg(
        F.count("*").cast("double").alias("number")))
    if table.select("training", "label").distinct().count() < 4:
        return "0D", {}
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="number").fit(features.where("training"))

    def score(values: dict[str, str]) -> str:
        return " + ".join(f"{weight!r}D * {_tree_sql(tree._java_obj.rootNode(), values)}"
                          for tree, weight in zip(model.trees, model.treeWeights))

    measured = (table.where("not training").groupBy("kind", F.round(F.expr(score({f: f for f in FEATURES})), 2).alias("score"))
                .agg(F.sum(F.col("label") * F.col("number")).alias("right"), F.sum("number").alias("all"))
                .orderBy(F.desc("score")).collect())
    least = {}
    for number, kind in enumerate(KINDS):
        right, total = 0.0, 0
        for row in measured:
            if row["kind"] == number:
                right, total = right + row["right"], total + row["all"]
                if right >= PRECISION * total:
                    least[kind] = row["score"] - 0.005
    return score(FEATURES), least


def personal_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of kind, start and end.

    Positions count code points, ends are exclusive.  ``base`` holds what the
    strict rules find, ``spans`` also the accepted proposals that overlap no
    other span; both are ordered by kind, then start.  A null text has none.
    Columns of ``docs`` with these two names are replaced.
    """
    given = [c for c in docs.columns if c.lower() not in ("base", "spans")]
    return _with_spans(docs).select(*[F.col("given").getField(c).alias(c) for c in given], "base", "spans")


def _with_spans(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``given``, its ``text``, ``base`` and ``spans``."""
    found = find_spans(docs.select(F.struct("*").alias("given"), "text"))
    score, least = _train(find_spans(docs.select("text")))
    taken = F.concat(*[f"_base_{k}" for k in KINDS])
    for kind in least:
        likely = F.expr(f"filter(_generous_{kind}, x -> ({score}) >= {least[kind]!r}D)")
        found = found.withColumn("_taken", taken).withColumn(
            f"_added_{kind}", F.filter(likely, lambda x: ~_overlaps(F.col("_taken"), x)))
        taken = F.concat("_taken", f"_added_{kind}")

    def listed(kind: str, *columns: str) -> Column:
        return F.transform(F.array_sort(F.concat(*columns)), lambda x: F.struct(
            F.lit(kind).alias("kind"), x["s"].alias("start"), x["e"].alias("end")))

    return found.select(
        "given", "text", F.concat(*[listed(k, f"_base_{k}") for k in KINDS]).alias("base"),
        F.concat(*[listed(k, f"_base_{k}", *[f"_added_{k}"] * (k in least)) for k in KINDS]).alias("spans"))


def joined_spans(spans: str) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind in brackets.

    Overlapping spans become one.  ``n_chars``, if there, is measured anew; null
    texts stay null and texts without personal data stay as they are.  Further
    columns are kept, whatever their names.
    """
    ordered = F.array_sort(F.transform("spans", lambda x: F.struct(x["start"], x["end"], x["kind"])))
    start = F.expr("named_struct('at', 0, 'out', cast(array() as array<string>))")

    def step(a: Column, x: Column) -> Column:
        before = F.substring(F.col("text"), a["at"] + 1, x["start"] - a["at"])
        return F.struct(F.greatest(a["at"], x["end"]).alias("at"), F.when(
            x["start"] >= a["at"], F.concat(a["out"], F.array(before, F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]")))))
            .otherwise(a["out"]).alias("out"))

    rest = F.aggregate(ordered, start, step, lambda a: F.concat(
        F.array_join(a["out"], ""), F.substring(F.col("text"), a["at"] + 1, F.char_length("text"))))
    out = _with_spans(docs).withColumn("text", F.when(F.size("spans") > 0, rest).otherwise(F.col("text")))
    columns = {c: F.col("given").getField(c) for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("spans") > 0, F.char_length("text").cast("long")).otherwise(columns["n_chars"])
    return out.select(*[column.alias(c) for c, column in columns.items()])
