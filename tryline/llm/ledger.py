"""Quality rules as a ledger: every rule is evaluated once and leaves one bit.

``measure`` takes a text's figures, ``ledger`` turns them into a bitmask of
failed rules, and policies, which are versioned sets of rules, decide from
the bits alone. Changing a policy, or asking what a rule contributes, never
reads the texts again. Harsh language is told by beginnings of words that
labelled texts teach, in any language. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tryline.sources.sinks import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

#: Letters of a word's beginning that can mark it as harsh. A shorter word stands for itself.
BEGINNINGS = (4, 5, 6)

#: SQL conditions on the measurements. Bit i is set when rule i fails. Stored ledgers keep their bits, so append
#: new rules and never reorder them.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "n_repeat_words * 100 > n_words * 50",
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "word_length": "word_chars < 2 * greatest(n_words, 1) OR word_chars > 15 * n_words",
    "capitals": "n_upper > 0.3 * word_chars",
    "harsh_words": "harshness > 0.03 * n_words",
}

#: Policies by version: a document is kept if none of the policy's rules fails.
POLICIES: dict[str, tuple[str, ...]] = {
    "length-and-repetition": ("few_words", "repeated_words"),
    "prose": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals"),
    "civil-prose": tuple(RULES),
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which the array holds at least twice."""
    def windows(w):
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def starts(hashes):
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.sort_array(let(ranked, lambda r: F.transform(F.filter(
            r, lambda x, i: F.coalesce(x["h"] == F.get(r, i + 1)["h"], F.lit(False))
            | F.when(i > 0, x["h"] == F.get(r, i - 1)["h"]).otherwise(False)), lambda x: x["at"])))

    def covered(at):
        steps = F.transform(at, lambda a, i: F.coalesce(F.least(F.get(at, i + 1) - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(words) < 3, 0).otherwise(let(words, lambda w: let(windows(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(starts(h), covered)))))


def spoken(text: Column) -> Column:
    """Runs of letters in lower case."""
    return F.split(F.lower(text), r"[^\p{L}]+")


def harsh_beginnings(docs: DataFrame, labels: DataFrame, most_texts: int = 12_000, most: int = 400) -> dict[str, float]:
    """Beginnings of words that mark toxic texts, each with the log of how much likelier toxic texts hold it.

    Learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic): from
    ``most_texts`` labelled documents, chosen by hash, whose copies count once.
    At most ``most`` beginnings are taken, all with a difference in share of
    over eight standard errors. NULL labels and texts teach nothing; without both kinds of text there are none.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = docs.select("doc_id").distinct().join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    texts = docs.select("doc_id", "text").join(F.broadcast(materialize(chosen)), "doc_id").where("text IS NOT NULL")
    begun = F.flatten(F.transform(spoken(F.col("text")), lambda w: F.array(*[F.left(w, F.lit(n)) for n in BEGINNINGS])))
    sample = materialize(texts.groupBy(F.xxhash64("text")).agg(F.max("toxic").alias("toxic"), F.first(F.array_distinct(begun)).alias("begun")))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, civil = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not civil:
        return {}
    n, of_toxic = F.col("n"), F.col("of_toxic")
    share = n / (toxic + civil)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / civil))
    apart = of_toxic / toxic - (n - of_toxic) / civil
    weight = F.ln((of_toxic + 0.5) / (toxic + 1)) - F.ln((n - of_toxic + 0.5) / (civil + 1))
    counted = sample.select("toxic", F.explode("begun").alias("begun")).groupBy("begun").agg(F.count("*").alias("n"), F.sum("toxic").alias("of_toxic"))
    marked = counted.where((F.col("begun") != "") & (apart > 8 * error)).select("begun", weight.alias("weight"), (apart / error).alias("clear"))
    return {r["begun"]: r["weight"] for r in marked.orderBy(F.desc("clear"), "begun").limit(most).collect()}


def harshness(text: Column, harsh: Mapping[str, float]) -> Column:
    """Total weight of the words that begin like one in ``harsh``; a word counts by its heaviest beginning."""
    if not harsh:
        return F.lit(0.0)
    weights = F.create_map(*[F.lit(x) for pair in harsh.items() for x in pair])
    near = F.filter(spoken(text), lambda w: F.left(w, F.lit(BEGINNINGS[0])).isin(sorted({b[:BEGINNINGS[0]] for b in harsh})))
    heaviest = lambda w: F.coalesce(F.greatest(*[F.try_element_at(weights, F.left(w, F.lit(n))) for n in BEGINNINGS]), F.lit(0.0))
    return F.aggregate(near, F.lit(0.0), lambda total, w: total + heaviest(w))


def measure(docs: DataFrame, text: str = "text", harsh: Mapping[str, float] = {}) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_upper, harshness, n_lines, n_dup_lines and n_repeat_words.

    Words are what white space separates; word_chars are their code points and
    n_upper the capitals A-Z. Lines count if they hold a word; a dup line
    equals an earlier one. A NULL text counts as empty: all figures are 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return (
        docs.withColumn("_words", F.array_remove(F.split(whole, SPACE), ""))
        .withColumn("_lines", F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long"),
            "n_upper": (F.length(whole) - F.length(F.regexp_replace(whole, "[A-Z]+", ""))).cast("long"),
            "harshness": harshness(whole, harsh),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        })
        .drop("_words", "_lines")
    )


def ledger(docs: DataFrame, text: str = "text", harsh: Mapping[str, float] = {}) -> DataFrame:
    """``docs`` with their measurements and ``failed_rules``, one bit for each failed rule.

    ``harsh`` holds the weights that ``harsh_beginnings`` learns; without them no text is harsh.
    An empty or NULL text fails few_words and word_length. Columns of ``docs``
    named like a measurement are replaced; repeated rows each get their own entry.
    """
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(0) for i, failed in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, text, harsh).withColumn("failed_rules", total.cast("long"))


def mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def passes(policy: str) -> Column:
    """Whether a ledger entry has none of the policy's bits."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by bitmask, so its size no longer matters.
    """
    rules, whole = POLICIES[policy], mask(POLICIES[policy])
    by_bits = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(whole)).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in rules]))
    return (
        by_bits.select("bits", "count", each.alias("r")).groupBy("r.rule")
        .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
             F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"))
    )
