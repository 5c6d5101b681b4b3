"""Personal data by weak supervision, in column expressions alone.

Four kinds have a strict form (email, ip, card, phone) and are always
reported. Looser candidates, such as phone numbers without a country code or
addresses written with "at" and "dot", are voted on by labelers: one for the
form, one for word lists, one for the words before it. Expectation
maximisation estimates how far each labeler can be trusted, from counts of
vote patterns; a span classifier is then trained on the resulting labels and
decides from a candidate's features.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tryline.llm.ledger import let
from tryline.sources.sinks import materialize

KINDS = ("email", "ip", "card", "phone", "loose_email", "loose_phone", "id_number", "name")
#: Strict forms. A look at the next character comes first, as it rules out most places; possessive loops keep long runs linear and match what plain ones would, leftmost first.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidates that need more evidence than their form.
LOOSE = {
    "loose_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}+\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?[A-Za-z]{2,10}+",
    "loose_phone": r"(?=[(0-9])(?<![A-Za-z0-9+.-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,5}(?![A-Za-z0-9.-])",
    "id_number": r"(?=[A-Z0-9])(?<![A-Za-z0-9+.-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7})(?![A-Za-z0-9-])",
    "name": r"(?=[MDP])(?<![A-Za-z])(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20[A-Z][a-z]{1,20}(?:\x20[A-Z][a-z]{1,20})?",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: What a text must contain for a form to be worth looking for.
NEEDS = {"email": "@", "phone": "+", "loose_email": "dot"}
#: Words that announce personal data, and words that announce other numbers.
CUES = r"(?i)\b(?:call|phone|tel|mobile|cell|fax|contact|reach|e-?mail|mail|write|ssn|social security|passport|iban|account|signed|dear|from)\b"
OTHER_CUES = r"(?i)\b(?:version|isbn|page|order|invoice|serial|model|part|figure|table|score|ratio)\b"
#: Mail providers, area codes kept for fiction and freephone use, and frequent given names.
KNOWN = (r"(?i)(?:gmail|yahoo|hotmail|outlook|icloud|proton|example|\b(?:555|800|888|877|866)\b"
         r"|\b(?:james|mary|john|anna|peter|maria|david|laura|paul|julia|thomas|sara|daniel|emma|lucas|sofia)\b)")
MARK = "\x01"
VOTES = 4
#: Beyond the end of any text.
FAR = 1 << 40


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def highest(values: Column) -> Column:
    return F.coalesce(F.array_max(values), F.lit(0).cast("long"))


def ends(lengths: Column, block: int = 256) -> Column:
    """Running totals of an array, by blocks so that long arrays stay cheap."""
    return running(lengths, total, lambda a, b: a + b, block)


def running(values: Column, fold: Callable[[Column], Column], join: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """``fold`` of each beginning of an array that has entries; ``join`` merges the results of two parts."""
    def of_blocks(blocks):
        folded = F.transform(blocks, fold)
        return let(folded, lambda s: F.flatten(F.transform(blocks, lambda b, k: let(fold(F.slice(s, 1, k)), lambda base: F.transform(
            b, lambda _, i: join(base, fold(F.slice(b, 1, i + 1))))))))

    return let(F.transform(F.sequence(F.lit(1), F.size(values), F.lit(block)), lambda i: F.slice(values, i, block)), of_blocks)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """(kind, start, end, value, before) of every match; offsets in code points, end exclusive."""
    def located(parts):
        lengths = F.transform(parts, lambda p: F.length(p).cast("long"))
        return let(ends(lengths), lambda e: F.filter(F.transform(parts, lambda p, i: F.when(i % 2 == 1, F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), F.get(e, i - 1).alias("start"), F.get(e, i).alias("end"),
            p.alias("value"), F.right(F.get(parts, i - 1), F.lit(40)).alias("before")))), lambda m: m.isNotNull()))

    parts = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK, -1)
    present = text.contains(NEEDS[kind]) & text.rlike(pattern) if kind in NEEDS else text.rlike(pattern)
    return F.when(present, let(parts, located))


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def worth(i):
        d = F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, d * 2 - 9).otherwise(d * 2).cast("long")

    return total(F.transform(F.sequence(F.lit(1), F.length(digits)), worth)) % 10 == 0


def strict(kind: str) -> Callable[[Column], Column]:
    """The test that a match of a strict form must pass."""
    def holds(match):
        digits = F.regexp_replace(match["value"], "[^0-9]+", "")
        return {
            "email": F.lit(True),
            "ip": match["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
            "card": F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False),
            "phone": F.length(digits).between(10, 15),
        }[kind]

    return holds


def described(found: Column, base: bool) -> Column:
    """Votes as bits (form, word lists, words before, no other number announced) and features of each match."""
    def describe(m):
        digits = F.length(F.regexp_replace(m["value"], "[^0-9]+", ""))
        form = F.lit(True) if base else (m["value"].rlike(r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^[A-Z]{2}[0-9]{2}|(?i)[(\[]at[)\]]|^(?:Mr|Mrs|Dr)"))
        votes = [form, m["value"].rlike(KNOWN), m["before"].rlike(CUES), ~m["before"].rlike(OTHER_CUES)]
        bits = reduce(lambda a, b: a + b, [v.cast("int") * (1 << i) for i, v in enumerate(votes)])
        features = F.concat_ws("/", m["kind"], F.least(digits, F.lit(20)), m["before"].rlike(CUES).cast("int"),
                               m["before"].rlike(OTHER_CUES).cast("int"), m["value"].rlike(r"[()\[\]]").cast("int"))
        return F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"),
                        F.lit(base).alias("base"), bits.alias("votes"), features.alias("features"))

    return F.coalesce(F.transform(found, describe), F.array().cast(
        "array<struct<start:bigint,kind:int,end:bigint,base:boolean,votes:int,features:string>>"))


def candidates(text: str = "text") -> Column:
    """All strict spans and loose candidates of a text, by start and kind; none for NULL."""
    clean = F.translate(F.coalesce(F.col(text), F.lit("")), MARK, "\x02")

    def all_kinds(t):
        own = [described(F.filter(matches(t, k, p), strict(k)), True) for k, p in FORMS.items()]
        return F.concat(*own, *[described(matches(t, k, p), False) for k, p in LOOSE.items()])

    def apart(found):
        """Without loose candidates that overlap a strict span.

        Of the strict spans before a candidate in order, one overlaps it if the furthest end lies beyond its start; of
        those after it, if the next one starts before its end. Starts are negated to look for the next by the same means.
        """
        reach = running(F.transform(found, lambda c: F.when(c["base"], c["end"]).otherwise(0)), highest, F.greatest)
        starts = F.transform(F.reverse(found), lambda c: F.when(c["base"], FAR - c["start"]).otherwise(0))
        free = let(reach, lambda before: let(F.reverse(running(starts, highest, F.greatest)), lambda after: F.filter(
            found, lambda c, i: c["base"] | ((F.get(before, i) <= c["start"]) & (FAR - F.get(after, i) >= c["end"])))))
        return F.when(F.exists(found, lambda c: ~c["base"]) & F.exists(found, lambda c: c["base"]), free).otherwise(found)

    return let(F.array_sort(let(clean, all_kinds)), apart)


def posterior(model: Column, votes: Column) -> Column:
    """Probability that a candidate with these votes is true.

    ``model`` is an array: the share of true candidates, then each labeler's
    chance of a vote for true candidates, then for false ones.
    """
    odds = F.ln(F.get(model, 0) / (1 - F.get(model, 0)))
    for i in range(VOTES):
        hit, miss = F.get(model, 1 + i), F.get(model, 1 + VOTES + i)
        odds += F.when(votes.bitwiseAND(1 << i) != 0, F.ln(hit / miss)).otherwise(F.ln((1 - hit) / (1 - miss)))
    return 1 / (1 + F.exp(-odds))


def reliabilities(patterns: Column, rounds: int = 30) -> Column:
    """The model for ``posterior``, by expectation maximisation over an array of (votes, n)."""
    def weight(expected, of):
        return F.aggregate(expected, F.lit(0.0), lambda a, e: a + e["n"] * of(e))

    def improved(model, _):
        def maximised(expected):
            true, false = weight(expected, lambda e: e["p"]), weight(expected, lambda e: 1 - e["p"])
            voted = lambda e, i: (e["votes"].bitwiseAND(1 << i) != 0).cast("int")
            hits = [(weight(expected, lambda e: e["p"] * voted(e, i)) + 4) / (true + 5) for i in range(VOTES)]
            misses = [(weight(expected, lambda e: (1 - e["p"]) * voted(e, i)) + 1) / (false + 5) for i in range(VOTES)]
            return F.array((true + 1) / (true + false + 2), *hits, *misses)

        return let(F.transform(patterns, lambda x: F.struct(x["votes"], x["n"], posterior(model, x["votes"]).alias("p"))), maximised)

    start = F.array(*map(F.lit, [0.5] + [0.8] * VOTES + [0.3] * VOTES))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, improved)


def accepted_features(counts: DataFrame) -> list[str]:
    """Features that the span classifier takes for personal data.

    It is a naive Bayes model over the parts of ``features``, trained on the
    labelers' joint verdict; ``counts`` has a row per votes and features.
    """
    everything, same_part = Window.partitionBy(), Window.partitionBy("place", "part")
    odds = lambda window: F.ln(F.sum("true").over(window) + 0.5) - F.ln(F.sum("false").over(window) + 0.5)
    model = reliabilities(F.collect_list(F.struct("votes", "n")).over(everything))
    soft = (counts.withColumn("p", posterior(model, F.col("votes"))).groupBy("features")
            .agg(F.sum(F.col("n") * F.col("p")).alias("true"), F.sum(F.col("n") * (1 - F.col("p"))).alias("false")))
    parts = soft.withColumn("prior", odds(everything)).select("*", F.posexplode(F.split("features", "/")).alias("place", "part"))
    scored = parts.withColumn("weight", odds(same_part) - F.col("prior")).groupBy("features", "prior").agg(F.sum("weight").alias("weight"))
    return [r["features"] for r in scored.where(F.col("prior") + F.col("weight") > 0).collect()]


def find_personal(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The kept columns and ``spans``: (start, kind, end, base) of all personal data, by start and kind.

    ``kind`` is a position in KINDS. Strict spans have ``base`` set and do not
    depend on other documents; further ones are those that the classifier
    accepts. NULL and empty texts have no spans, repeated rows each get theirs.
    Texts are read once; what is stored in between are candidates only.
    """
    found = materialize(docs.select(*keep, candidates(text).alias("_found")))
    counts = found.select(F.explode("_found").alias("c")).groupBy("c.votes", "c.features").agg(F.count("*").alias("n"))
    small = docs.sparkSession.createDataFrame(counts.collect(), counts.schema).coalesce(1)  # a few hundred rows
    accepted = accepted_features(small)
    return found.withColumn("spans", F.transform(
        F.filter("_found", lambda c: c["base"] | c["features"].isin(accepted)),
        lambda c: F.struct(c["start"], c["kind"], c["end"], c["base"]))).drop("_found")
