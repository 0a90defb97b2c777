"""Search for secrets in texts, by form and by randomness, in DataFrame expressions alone.

Three forms are always secrets: a value assigned to a telling name, a cloud
access key, and a long hexadecimal number. Other long tokens go through a
battery of tests. For the encoding that a token's characters suggest:

- chi-squared: how evenly the token uses the encoding's alphabet,
- runs: how often it changes between the alphabet's halves,
- serial correlation: whether a character tells about the next one.

The last two must not contradict a random origin. The first gives the
probability that ordinary words of this length spread so evenly. A
Benjamini-Hochberg threshold on that, for each band of lengths over the whole
table, bounds the share of ordinary tokens among those reported. Tokens that the
other tests rule out can't be reported, so they don't count towards it: long
paths in some texts don't hide the secrets of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codegraph import session

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs are maximal, so asking for the least length here finds the same ones as dropping short runs.
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "random"]

TOKEN = "[A-Za-z0-9+/_-]{20,}"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE16 = "0123456789abcdef"
#: Chance that two characters of ordinary words are equal, given that all are in the alphabet.
TEXT_REPEATS = {BASE64: 0.066, BASE32: 0.066, BASE16: 0.26}
#: Standard deviations at which the runs and correlation tests reject a random origin (1 in 1000).
REJECTED = 3.3

def matches(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """The matches ``found`` of ``pattern`` in order: each with its length and that of the text since the last one.

    What lies between matches comes from splitting at the same pattern, which texts
    without a match are spared. A match itself is kept only where later tests need it.
    """
    gaps = F.when(F.size(found) == 0, F.array().cast("array<string>")).otherwise(F.slice(F.split(text, pattern), F.lit(1), F.size(found)))
    long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGN, 1)) >= 8 if kind == "assign" else F.lit(True)
    return F.transform(
        F.arrays_zip(gaps.alias("gap"), found.alias("match")),
        lambda x, at: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), at.alias("at"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"),
            long_enough(x["match"]).alias("counts"), (x["match"] if kind == "random" else F.lit(None).cast("string")).alias("token"),
        ),
    )


def place_matches(found: DataFrame) -> DataFrame:
    """``row, kind, start, end, token`` of secrets of known form and of tokens that touch none of them.

    A match starts where the lengths before it end, and a token is clear of known
    secrets if those before it end by its start and those after it start from its end.
    Both are running values over the matches of one text, so the work grows with their
    number, and a text with very many is sorted on disk if need be.
    """
    of_kind = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    in_text = Window.partitionBy("row").orderBy("start", "end", "kind")
    known = F.col("kind") < KINDS.index("random")
    placed = found.repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(of_kind).cast("int")).withColumn(
        "start", F.col("end") - F.col("length")
    )
    placed = placed.filter("counts").withColumns({
        "ended": F.max(F.when(known, F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, 0)),
        # Known secrets that start later but within the token; in reverse order they have gone by already.
        "starts": F.min(F.when(known, F.col("start"))).over(
            Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
        ),
    })
    clear = (F.coalesce("ended", F.lit(0)) <= F.col("start")) & (F.coalesce("starts", F.col("end")) >= F.col("end"))
    return placed.filter(known | clear).select("row", "kind", "start", "end", "token")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def battery(tokens: DataFrame) -> DataFrame:
    """Add the tests' results to rows with a ``token``: ``text_exponent`` and ``looks_random``.

    ``text_exponent`` is minus ten times the decimal logarithm of a bound on the
    probability that ordinary words are as even as the token.
    """
    token, lower = F.col("token"), F.lower("token")
    one_case = (token == lower) | (token == F.upper("token"))
    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    alphabet = (
        F.when(lower.rlike("^[0-9a-f]+$") & one_case, BASE16).when(token.rlike("^[A-Z2-7]+$"), BASE32).otherwise(BASE64)
    )
    repeats = F.create_map(*[F.lit(x) for pair in TEXT_REPEATS.items() for x in pair])
    df = tokens.withColumns({"alphabet": alphabet, "mixed": mixed}).withColumn(
        "letters", F.when(F.col("alphabet") == BASE16, lower).otherwise(F.translate("token", "-_", "+/"))
    )
    df = df.withColumns({
        "size": F.length("alphabet").cast("double"),
        "n": F.length("token").cast("double"),
        "repeats": F.element_at(repeats, F.col("alphabet")),
        "codes": F.transform(F.split("letters", ""), lambda c: F.position(c, F.col("alphabet")).cast("double")),
        "squares": _sum(F.transform(
            F.array_distinct(F.split("letters", "")),
            lambda c: F.pow(F.length("letters") - F.length(F.replace(F.col("letters"), c, F.lit(""))), F.lit(2)),
        )),
    })
    n, size = F.col("n"), F.col("size")
    mean = F.col("total") / n
    df = df.withColumns({
        "chi2": size * F.col("squares") / n - n,
        "text_chi2": size * (1 + (n - 1) * F.col("repeats")) - n,
        "total": _sum(F.col("codes")),
        "next": F.slice("codes", F.lit(2), F.size("codes")),
        "high": F.size(F.filter("codes", lambda c: c > size / 2)).cast("double"),
    })
    pairs = F.arrays_zip(F.slice("codes", F.lit(1), F.size("next")).alias("a"), F.col("next").alias("b"))
    df = df.withColumns({
        "text_z": (F.col("text_chi2") - F.col("chi2")) / F.sqrt(2 * (2 * F.col("text_chi2") - (size - 1))),
        "runs": 1 + F.size(F.filter(pairs, lambda p: (p["a"] > size / 2) != (p["b"] > size / 2))),
        "expected_runs": 1 + 2 * F.col("high") * (n - F.col("high")) / n,
        "together": _sum(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean))),
        "spread": _sum(F.transform("codes", lambda c: F.pow(c - mean, F.lit(2)))),
    })
    runs_sd = F.sqrt((F.col("expected_runs") - 1) * (F.col("expected_runs") - 2) / (n - 1))
    runs_z = F.abs(F.col("runs") - F.col("expected_runs")) / runs_sd
    serial_z = F.abs(F.try_divide("together", "spread")) * F.sqrt(n)
    # The tail of a normal variable beyond z is at most half of exp(-z^2 / 2).
    exponent = 10 * (F.log10(F.lit(2.0)) + F.pow(F.greatest("text_z", F.lit(0.0)), F.lit(2)) / 2 * F.log10(F.exp(F.lit(1.0))))
    return df.select(
        *tokens.columns,
        F.least(exponent, F.lit(999.0)).cast("int").alias("text_exponent"),
        F.coalesce(F.col("mixed") & (runs_z < REJECTED) & (serial_z < REJECTED), F.lit(False)).alias("looks_random"),
    )


def discovery_thresholds(tests: DataFrame, rate: float) -> DataFrame:
    """Per length ``band`` the least ``text_exponent`` that keeps false discoveries below ``rate``.

    Tests are counted per whole exponent, at most 1,000 a band, so no ranking of
    all tokens is needed.
    """
    counts = tests.groupBy("band", "text_exponent").count()
    down = Window.partitionBy("band").orderBy(F.desc("text_exponent"))
    return (
        counts.withColumns({"reached": F.sum("count").over(down), "all": F.sum("count").over(Window.partitionBy("band"))})
        .filter(F.pow(F.lit(10.0), -F.col("text_exponent") / 10) <= rate * F.col("reached") / F.col("all"))
        .groupBy("band").agg(F.min("text_exponent").alias("least"))
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.01) -> DataFrame:
    """One row per document: ``id_col, secrets``, each secret a struct ``start, kind, end``.

    Places count code points, end exclusive; ``kind`` is an index into ``KINDS``.
    Spans are sorted by start, then kind. Random tokens that overlap a secret of
    known form aren't listed again. ``rate`` bounds the share of ordinary tokens
    among the random ones. Null texts are empty; repeated rows are each scanned;
    null ids stay null; other columns are ignored; an empty table gives an empty
    result.
    """
    text, patterns = F.col("text"), {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": TOKEN}
    named = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    found = named.withColumns(
        {kind: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()}
    )
    every = F.concat(*(matches(text, F.col(kind), pattern, kind) for kind, pattern in patterns.items()))
    # A text without matches keeps one row, so that it isn't lost.
    rows = session.materialize(
        found.select("row", "id", F.inline_outer(every)), "secret-matches"
    )
    spans = session.materialize(place_matches(rows.filter("kind IS NOT NULL").drop("id")), "secret-spans")
    tests = session.materialize(
        battery(spans.filter("token IS NOT NULL")).filter("looks_random")
        .withColumn("band", F.floor(F.log2(F.length("token"))).cast("int")).drop("token", "looks_random"),
        "token-tests",
    )
    # One row for each doubling of a token's length.
    thresholds = F.broadcast(discovery_thresholds(tests, rate))
    random = tests.join(thresholds, "band").filter("text_exponent >= least")
    secrets = spans.filter("token IS NULL").unionByName(random, allowMissingColumns=True).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("secrets")
    )
    return rows.filter("coalesce(at, 0) = 0").select("row", "id").distinct().join(secrets, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType)).alias("secrets")
    )
