"""Personal data: candidate spans, boosted trees, and redaction.

Exact patterns with their checks (address ranges, Luhn digits, digit counts)
find the plain cases.  Looser patterns propose further, overlapping spans such
as national telephone numbers or disguised addresses.  Boosted trees learn from
plain cases rewritten into such forms, and from look-alikes that fail their
checks, and add those proposals whose score is high enough for their kind.  Spans are half open and count
code points.  Everything on the texts is built-in Spark SQL: the fitted trees
become one expression.
"""

from __future__ import annotations

import math
import random
import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio.llm.steps import packed, unpacked
from panelfolio.llm.text import let, read_documents, whole_text
from panelfolio.store import TableStore

KINDS = ("email", "ip", "card", "phone")
LOCAL = r"[A-Za-z0-9._%+-]"
#: Kind, pattern, and what a text must hold for the pattern to be worth trying.  Possessive repeats keep long runs
#: linear; the look-behinds only skip starts from which the pattern fails as it did from the start of the run.
EXACT = (
    ("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"@"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
)
#: Every match of a loose pattern holds what its text must hold, so that no match depends on the rest of the text.
LOOSE = (
    ("email", rf"(?<!{LOCAL}){LOCAL}++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++", r"@|[(\[]at[)\]]"),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:\x20?\[?\.\]?\x20?[0-9]{1,3}){3}(?![0-9])", r"[0-9]\x20?\[?\.\]?\x20?[0-9]"),
    ("card", r"(?<![0-9A-Za-z])[0-9](?:[\x20./-]{0,2}[0-9]){11,18}(?![0-9A-Za-z])", r"[0-9][\x20./-]{0,2}[0-9]"),
    ("phone", r"(?<![0-9A-Za-z])\(?[0-9]{2,4}\)?[\x20./-]{0,2}[0-9]{3,4}[\x20./-][0-9]{4}(?![0-9A-Za-z])", r"[0-9][\x20./-][0-9]{4}"),
)
PROMISING = "|".join(hint for _, _, hint in LOOSE)
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
MARK, OTHER_MARK = "", ""
CONTEXT = 24
SPAN = "struct<start:bigint,kind:int,end:bigint,value:string,before:string,after:string>"
PRECISION = 0.98
TREES = 12
EXAMPLES = 100
CONTEXT_WORDS = r"(?i)tel|phone|call|fax|mobile|mail|contact|card|visa|account|address|host|server"


def found(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` with the characters around them."""
    number = KINDS.index(kind)

    def spans(pieces: Column) -> Column:  # texts between matches and matches take turns
        start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

        def step(so_far: Column, i: Column) -> Column:
            gap, value = F.get(pieces, i - 1), F.get(pieces, i)
            begin = so_far["at"] + F.length(gap)
            end = begin + F.length(value)
            span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"), value.alias("value"),
                            F.right(gap, F.lit(CONTEXT)).alias("before"), F.left(F.get(pieces, i + 1), F.lit(CONTEXT)).alias("after"))
            return F.struct(end.alias("at"), F.concat(so_far["out"], F.array(span)).alias("out"))

        return F.when(F.size(pieces) > 1, F.aggregate(
            F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)), start, step, lambda x: x["out"])).otherwise(start["out"])

    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(OTHER_MARK)), pattern, f"{MARK}$0{MARK}")
    return F.when(text.rlike(hint), let(F.split(marked, MARK, -1), spans)).otherwise(F.array().cast(f"array<{SPAN}>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def weighed(i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda s, i: s + weighed(i)) % 10 == 0


def valid(kind: str) -> object:
    """The check that a match of the exact pattern must pass."""
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": lambda s: F.when(F.length(digits(s["value"])).between(12, 19), luhn(digits(s["value"]))).otherwise(False),
        "phone": lambda s: F.length(digits(s["value"])).between(9, 15),
    }[kind]


def exact_spans(text: Column) -> Column:
    return F.concat(*(F.filter(found(text, *rule), valid(rule[0])) for rule in EXACT))


def proposals(text: Column) -> Column:
    return F.concat(*(found(text, *rule) for rule in LOOSE))


def plausible(span: Column) -> Column:
    """Whether a proposed span passes the check of its kind, whatever stands between its parts."""
    value, number = span["value"], digits(span["value"])
    return F.when(span["kind"] == 0, value.rlike("[A-Za-z]{2}$")).when(
        span["kind"] == 1, value.rlike(rf"^{OCTET}(?:[^0-9]+{OCTET}){{3}}$")).when(
        span["kind"] == 2, F.when(F.length(number).between(12, 19), luhn(number)).otherwise(False)).otherwise(
        F.length(number).between(9, 15))


def traits(span: Column) -> dict[str, Column]:
    """Format and context of a proposed span, as numbers."""
    value, number = span["value"], lambda c: c.cast("double")
    return {
        "kind": number(span["kind"]), "length": number(F.length(value)), "digits": number(F.length(digits(value))),
        "groups": number(F.regexp_count(value, F.lit("[0-9]+"))), "dots": number(F.regexp_count(value, F.lit(r"\."))),
        "dashes": number(F.regexp_count(value, F.lit("-"))), "spaces": number(F.regexp_count(value, F.lit(" "))),
        "brackets": number(F.regexp_count(value, F.lit(r"[()\[\]]"))),
        "plausible": number(plausible(span)), "sentence": number(value.rlike(r"[^\x20]\.\x20")),
        "quoted": number(span["before"].rlike(r"[\"'=#/_]\s*$")), "joined": number(span["before"].rlike(r"\S$")),
        "number_after": number(span["after"].rlike(r"^[-.,/\x20]?[0-9]")), "named": number(span["before"].rlike(CONTEXT_WORDS)),
    }


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def as_expression(model: object, columns: dict[str, Column]) -> Column:
    """The summed output of the fitted trees as one nested condition for each tree."""
    inputs = list(columns.values())

    def branch(node: object) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(inputs[split.featureIndex()] <= split.threshold(), branch(node.leftChild())).otherwise(branch(node.rightChild()))

    total = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        total = total + weight * branch(tree._java_obj.rootNode())
    return total


def invented_cases(n: int = EXAMPLES) -> list[tuple[int, int, str, str, str]]:
    """Made-up plain cases of each kind, so that tables with few of their own can be learnt from too."""
    rng = random.Random(1)
    some = lambda characters, least, most: "".join(rng.choices(characters, k=rng.randint(least, most)))
    cases = []
    for i in range(n):
        card = some("0123456789", 15, 15)
        total = sum(int(d) if place % 2 else sum(divmod(2 * int(d), 10)) for place, d in enumerate(card))
        letters = string.ascii_lowercase
        values = (f"{some(letters, 2, 9)}@{some(letters, 3, 9)}.{rng.choice(('com', 'org', 'net', 'de'))}",
                  ".".join(str(rng.randint(0, 255)) for _ in range(4)), card + str(-total % 10),
                  f"+{rng.randint(1, 99)} {some('0123456789', 10, 10)}")
        cases += [(i, kind, value, f"{some(letters, 2, 9)} ", f" {some(letters, 2, 9)}") for kind, value in enumerate(values)]
    return cases


def rewritten(case: Column) -> Column:
    """A plain case in loose forms (``label`` 1), and look-alikes made of it that are no personal data (0)."""
    value, number, after = case["value"], digits(case["value"]), case["after"]

    def example(kind: int, label: int, form: Column, rest: Column = after) -> Column:
        return F.struct(F.lit(float(label)).alias("label"), F.struct(
            F.lit(kind).alias("kind"), form.alias("value"), case["before"].alias("before"), F.left(rest, F.lit(CONTEXT)).alias("after")).alias("span"))

    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    emails = []
    for at, dot in ((" [at] ", " [dot] "), ("(at)", "(dot)"), (" @ ", ".")):
        emails += [example(0, 1, F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))),
                   example(0, 0, F.concat(name, F.lit(f"{at}2{dot}50"))), example(0, 0, F.concat(name, F.lit(f"{at}noon. Then")))]
    addresses = []
    for dot in ("[.]", " .", " . ", ". "):
        addresses += [example(1, label, F.replace(v, F.lit("."), F.lit(dot)))
                      for label, v in ((1, value), (0, F.regexp_replace(value, "^[0-9]+", "612")))]
    last = F.right(number, F.lit(1)).cast("int")
    wrong = F.concat(F.left(number, F.length(number) - 1), ((last + 1) % 10).cast("string"))
    cards = [example(2, 0, F.regexp_replace(number, "^([0-9])", "$1."))]  # a decimal fraction
    for gap in (".", "/", " -", "-"):
        grouped = lambda n: F.regexp_replace(n, "([0-9]{4})(?=[0-9])", f"$1{gap}")
        width = 12 + 2 * len(gap)
        cards += [example(2, 1, grouped(number)), example(2, 0, grouped(wrong)),
                  example(3, 0, F.left(grouped(number), F.lit(width)), F.concat(F.substring(grouped(number), width + 1, 99), after))]
    national = F.right(number, F.lit(10))
    area, middle, end = F.left(national, F.length(national) - 7), F.left(F.right(number, F.lit(7)), F.lit(3)), F.right(number, F.lit(4))
    phones = [example(3, 1, F.concat(F.lit(a), area, F.lit(b), middle, F.lit(c), end))
              for a, b, c in (("(", ") ", "-"), ("", "-", "-"), ("", ".", "."), ("", " ", " "), ("", "/", " "))]
    phones += [example(3, 0, F.concat(F.left(number, F.lit(5)), F.lit(gap), end)) for gap in ("-", ".", " ")]  # postal codes, fractions
    of_kind = lambda i: F.array(*(emails, addresses, cards, phones)[i])
    return F.when(case["kind"] == 0, of_kind(0)).when(case["kind"] == 1, of_kind(1)).when(case["kind"] == 2, of_kind(2)).otherwise(of_kind(3))


def learn(docs: DataFrame, precision: float = PRECISION) -> tuple[object, list[float]] | None:
    """Boosted trees and, for each kind, the score from which held-out examples are right at least ``precision`` of the time.

    The examples are plain cases rewritten into loose forms, from all documents
    and from a made-up list, and proposals of the documents that fail their
    checks.  Examples with the same traits are learnt from as one that weighs as
    much.  A kind without a good enough score has an infinite one.  Returns None
    for an empty table.
    """
    if docs.isEmpty():
        return None
    half = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(2))
    texts = docs.select(half.alias("held_out"), whole_text().alias("text")).where(F.col("text").rlike(PROMISING))
    store = TableStore.for_run(docs.sparkSession, "privacy")
    seen = store.write(texts.select("held_out", exact_spans(F.col("text")).alias("exact"), proposals(F.col("text")).alias("loose")).select(
        "held_out", "exact", F.filter("loose", lambda s: ~plausible(s) & ~overlaps(s, F.col("exact"))).alias("failed")), "seen")
    fields = ("kind", "value", "before", "after")
    parts = lambda span: F.struct(*(span[f].alias(f) for f in fields))
    plain = seen.select("held_out", F.explode("exact").alias("case")).select("held_out", parts(F.col("case")).alias("case")).union(
        docs.sparkSession.createDataFrame(invented_cases(), "place long, kind int, value string, before string, after string").select(
            F.col("place") % 2, F.struct(*fields).alias("case")))
    failed = seen.select("held_out", F.explode("failed").alias("span")).select("held_out", F.lit(0.0).alias("label"), parts(F.col("span")).alias("span"))
    rows = plain.select("held_out", F.explode(rewritten(F.col("case"))).alias("x")).select("held_out", "x.label", "x.span").union(failed)
    columns = traits(F.col("span"))
    table = store.write(rows.select("held_out", "label", *(c.alias(n) for n, c in columns.items())).groupBy(
        "held_out", "label", *columns).agg(F.count("*").cast("double").alias("times")), "examples")
    vectors = VectorAssembler(inputCols=list(columns), outputCol="features").transform(table)
    model = GBTClassifier(maxIter=TREES, maxDepth=4, stepSize=0.3, seed=1, weightCol="times").fit(vectors.where("held_out = 0"))
    score = F.round(as_expression(model, {n: F.col(n) for n in columns}), 2)
    tally = table.where("held_out = 1").groupBy("kind", score.alias("score")).agg(
        F.sum(F.col("label") * F.col("times")).alias("right"), F.sum("times").alias("all")).orderBy(F.desc("score")).collect()
    thresholds = [math.inf] * len(KINDS)
    for kind in range(len(KINDS)):
        right = total = 0
        for row in (r for r in tally if r["kind"] == kind):
            right, total = right + row["right"], total + row["all"]
            if total >= 20 and right / total >= precision:
                thresholds[kind] = row["score"]
    return model, thresholds


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``exact`` and ``spans``: the plain cases, and these with what the trees add, sorted."""
    learnt = learn(docs)
    text = whole_text()
    own = docs.withColumn("exact", exact_spans(text)).withColumn("exact", F.array_sort("exact"))
    if learnt is None:
        return own.withColumn("spans", F.col("exact"))
    model, thresholds = learnt
    least = F.array(*map(F.lit, thresholds))

    def more(exact: Column) -> Column:
        right = F.filter(proposals(text), lambda s: ~overlaps(s, exact) & (
            F.round(as_expression(model, traits(s)), 2) >= F.get(least, s["kind"])))
        # Where two kinds fit the same characters, the first counts.
        return let(right, lambda all_: F.filter(all_, lambda s: ~overlaps(s, F.filter(all_, lambda o: o["kind"] < s["kind"]))))

    return own.withColumn("spans", F.when(text.rlike(PROMISING), F.array_sort(F.concat("exact", let(F.col("exact"), more)))).otherwise(F.col("exact")))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets and ``n_chars`` brought up to date.

    Null texts stay null; other columns stay as they are, whatever their names.
    """
    def step(so_far: Column, span: Column) -> Column:
        begin = F.greatest(span["start"], so_far["at"])
        kept = F.substring(F.col("text"), (so_far["at"] + 1).cast("int"), (begin - so_far["at"]).cast("int"))
        label = F.element_at(F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS)), span["kind"] + 1)
        return F.struct(F.greatest(span["end"], so_far["at"]).alias("at"), F.concat(
            so_far["out"], F.array(kept, F.when(span["start"] >= so_far["at"], label).otherwise(""))).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda x: F.concat(F.array_join(x["out"], ""), F.substring(F.col("text"), (x["at"] + 1).cast("int"), F.length("text")))
    cleaned = with_spans(packed(docs, "doc_id", "text")).withColumn(
        "text", F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(F.col("text")))
    return unpacked(cleaned.drop("exact", "spans"), docs)


def listed(spans: Column) -> Column:
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of plain cases, a digest of their places, and all spans, for every document; null texts count as empty."""
    spans = with_spans(read_documents(spark, tables).select("doc_id", "text"))
    count = lambda i: F.size(F.filter("exact", lambda s: s["kind"] == i)).cast("long")
    return spans.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
                        F.sha2(listed(F.col("exact")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
