"""Find secrets in documents: by known forms, and by a battery of randomness tests.

Known forms are assignments to password-like names, access keys and long hex
strings. Any other long run of letters and digits is a candidate. Its encoding
(hex, base32 or base64) gives an alphabet, and three tests ask how far the
characters are from ordinary names, words and paths, towards chance:

* chi-squared: random characters use the alphabet evenly, words repeat some.
* runs: random characters change often between small letters, capitals and
  digits, names seldom.
* serial correlation: a random character says nothing about the next one, while
  neighbours in a name tend to come from one part of the alphabet.

Neighbours are compared within the parts between "/", "_", "-", "+" and "=", so
joined words gain nothing from their joints. The tests give one p-value: the
chance that ordinary text looks as random. It falls with length, so a short
string needs much better evidence than a long one. A document's p-values go
through the Benjamini-Hochberg procedure, so the share of false finds stays
bounded however many candidates a text holds. Everything is built-in Spark SQL
over the row's own arrays, without a shuffle, and in proportion to a text's length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.corpus import read_corpus

#: Known forms in the order in which spans at one place are listed: (kind, pattern, group, its fewest characters).
FORMS = (
    (
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Expected share of false finds among the random strings of a document.
FALSE_DISCOVERY_RATE = 0.01
#: For each encoding: its pattern, its characters with small letters or letters first, and what ordinary text has of
#: them: the sums of the squares and of the cubes of the characters' shares, changes of kind and correlation of neighbours.
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", "abcdef0123456789", 0.12, 0.02, 0.15, 0.3),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066, 0.0057, 0.1, 0.3),
    ("", "abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.055, 0.0043, 0.2, 0.7),
)
#: Fewest characters, without joints, that the tests can judge.
LEAST_CHARS = 12
#: Lengths of lists that are added up one by one; longer ones are added up in blocks.
BLOCK = 256
MASK = "[SECRET]"

def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, even where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of a list of whole numbers from 0.

    Appending copies a list, so this is done in blocks, and then for the blocks' last numbers.
    """

    def last(seen: Column) -> Column:
        return F.coalesce(F.get(seen, F.size(seen) - 1), F.lit(0).cast("bigint"))

    def scan(numbers: Column) -> Column:
        none = F.array().cast("array<bigint>")
        return F.aggregate(numbers, none, lambda seen, x: F.array_append(seen, merge(last(seen), x)))

    def join(blocks: Column, ends: Column) -> Column:
        def shifted(block: Column, k: Column) -> Column:
            before = F.coalesce(F.get(ends, k - 1), F.lit(0).cast("bigint"))
            return F.transform(block, lambda x: merge(before, x))

        return F.flatten(F.transform(blocks, shifted))

    def in_blocks(numbers: Column) -> Column:
        count = F.ceil(F.size(numbers) / BLOCK).cast("int")
        starts = F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)))
        blocks = F.transform(starts, lambda k: scan(F.slice(numbers, k * BLOCK + 1, F.lit(BLOCK))))
        return _let(blocks, lambda x: _let(scan(F.transform(x, last)), lambda ends: join(x, ends)))

    return _let(values, in_blocks)


def _sum(a: Column, b: Column) -> Column:
    return a + b


def _matches(text: str, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans, with their texts, of a pattern's matches, left to right, whose group has enough characters.

    Texts between matches and the matches themselves take turns, so their
    lengths add up to places in code points.
    """
    hits, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(k)) for k in (0, group))
    between = F.transform(F.split(text, pattern, -1), F.length)
    none = F.array().cast("array<struct<start: bigint, rank: int, kind: string, end: bigint, hit: string>>")

    def placed(parts: Column, ends: Column) -> Column:
        def span(x: Column, k: Column) -> Column:
            end = F.get(ends, k)
            start = end - F.length(x["hit"])
            fields = {"start": start, "rank": F.lit(rank), "kind": F.lit(kind), "end": end, "hit": x["hit"]}
            return F.when(F.length(x["value"]) >= least, F.struct(*(c.alias(name) for name, c in fields.items())))

        return F.filter(F.transform(parts, span), lambda x: x.isNotNull())

    def sizes(parts: Column) -> Column:
        return F.transform(parts, lambda x: (x["gap"] + F.coalesce(F.length(x["hit"]), F.lit(0))).cast("bigint"))

    parts = F.arrays_zip(between.alias("gap"), hits.alias("hit"), values.alias("value"))
    listed = _let(parts, lambda x: _let(_running(sizes(x), _sum), lambda ends: placed(x, ends)))
    return F.when(F.col(text).rlike(pattern), listed).otherwise(none)


def _apart(candidates: Column, spans: Column) -> Column:
    """The candidates, none of which overlap, that touch none of the spans.

    In the order of their starts, a candidate is free if no span before it
    reaches it, and what comes next starts after it.
    """

    def event(x: Column, own: Column) -> Column:
        return F.struct(x["start"].alias("start"), own.alias("own"), x["end"].alias("end"))

    def free(found: Column, events: Column, reach: Column) -> Column:
        def alone(x: Column, k: Column) -> Column:
            following = F.coalesce(F.get(events, k + 1)["start"] >= x["end"], F.lit(True))
            return (x["own"] > 0) & (F.get(reach, k) <= x["start"]) & following

        return F.transform(F.filter(events, alone), lambda x: F.get(found, x["own"] - 1))

    def among(found: Column) -> Column:
        events = F.concat(
            F.transform(spans, lambda x: event(x, F.lit(0))), F.transform(found, lambda x, k: event(x, k + 1))
        )

        def ends(x: Column) -> Column:
            return F.transform(x, lambda e: F.when(e["own"] == 0, e["end"]).otherwise(F.lit(0).cast("bigint")))

        return _let(
            F.sort_array(events), lambda x: _let(_running(ends(x), F.greatest), lambda reach: free(found, x, reach))
        )

    return F.when((F.size(spans) == 0) | (F.size(candidates) == 0), candidates).otherwise(_let(candidates, among))


def _normal_cdf(z: str) -> str:
    """Page's approximation of the normal distribution function."""
    return f"(1 / (1 + exp(least(700D, -{z} * (1.5976D + 0.070566D * {z} * {z})))))"


def with_randomness(candidates: DataFrame, column: str) -> DataFrame:
    """Replace an array of strings by their test results: (p_value, even, runs, serial) each.

    ``even``, ``runs`` and ``serial`` are standard deviations from ordinary
    text towards randomness. They are not independent: their sum's variance is
    taken for correlations of a half.
    """
    encodings = [
        f"struct('{letters}' AS letters, {len(letters)}D AS a, {6 if len(letters) == 16 else 26} AS kind, "
        f"{squares}D AS squares, {cubes}D AS cubes, {changes}D AS changes, {serial}D AS serial)"
        for _, letters, squares, cubes, changes, serial in ENCODINGS
    ]
    cases = " ".join(f"WHEN s RLIKE '{x[0]}' THEN {code}" for x, code in zip(ENCODINGS, encodings, strict=True))
    steps = {
        "tested": f"transform({column}, s -> struct(s, CASE {cases} END AS e))",
        # Places in the alphabet from 0; joints have -1.
        "coded": """transform(tested, x -> struct(x.e, transform(
            filter(split(CASE WHEN x.e.a = 16 THEN lower(x.s) ELSE x.s END, ''), c -> c != ''),
            c -> instr(x.e.letters, c) - 1) AS v))""",
        "paired": """transform(coded, x -> struct(x.e, filter(x.v, c -> c >= 0) AS v, filter(
            zip_with(slice(x.v, 1, size(x.v) - 1), slice(x.v, 2, size(x.v) - 1), (c, d) -> struct(c, d)),
            p -> p.c >= 0 AND p.d >= 0) AS pairs))""",
        "counted": """transform(paired, x -> struct(x.e, double(size(x.v)) AS n, double(size(x.pairs)) AS m,
            aggregate(array_distinct(x.v), 0D, (t, d) -> t + pow(size(filter(x.v, c -> c = d)), 2)) AS squares,
            double(size(filter(x.pairs, p -> (p.c >= x.e.kind) != (p.d >= x.e.kind) OR (p.c >= 36) != (p.d >= 36)))) AS changes,
            aggregate(x.pairs, 0D, (t, p) -> t + (p.c - (x.e.a - 1) / 2) * (p.d - (x.e.a - 1) / 2)) AS product))""",
        # Chi-squared is a / n * squares - n; it is compared with its mean and deviation for ordinary text.
        "compared": f"""transform(counted, x -> CASE WHEN x.n >= {LEAST_CHARS} AND 2 * x.m >= {LEAST_CHARS} THEN struct(
            (x.n + x.n * (x.n - 1) * x.e.squares - x.squares) / sqrt(2 * x.n * (x.n - 1) * (x.e.squares - pow(x.e.squares, 2))
              + 4 * x.n * (x.n - 1) * (x.n - 2) * (x.e.cubes - pow(x.e.squares, 2))) AS even,
            (x.changes - x.m * x.e.changes) / sqrt(x.m * x.e.changes * (1 - x.e.changes)) AS runs,
            (x.e.serial * x.m - x.product * 12 / (x.e.a * x.e.a - 1)) / (0.9D * sqrt(x.m)) AS serial)
            ELSE struct(-99D AS even, -99D AS runs, -99D AS serial) END)""",
        column: f"transform(compared, x -> struct({_normal_cdf('(-(x.even + x.runs + x.serial) / sqrt(6D))')} AS p_value, x.even, x.runs, x.serial))",
    }
    for name, step in steps.items():  # one column after another, so that no lambda repeats an earlier step
        candidates = candidates.withColumn(name, F.expr(step))
    return candidates.drop(*list(steps)[:-1])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, base, spans) of every row.

    Spans are (start, rank, kind, end) in code points, end exclusive, in the
    order of their starts. ``base`` holds the known forms, ``spans`` also the
    random strings that touch none of them. A null text counts as an empty
    one, repeated rows are kept, a null doc_id stays null, other columns are
    left out, and an empty table gives no rows.
    """

    def spans(matches: Column) -> Column:
        return F.transform(matches, lambda x: F.struct(*(x[k].alias(k) for k in ("start", "rank", "kind", "end"))))

    forms = [spans(_matches("text", k, *form)) for k, form in enumerate(FORMS)]
    found = (
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
        .withColumn("base", F.sort_array(F.concat(*forms)))
        .withColumn("matches", _matches("text", len(FORMS), "random", CANDIDATE, 0, 0))
        .withColumn("matches", F.filter(_apart(F.col("matches"), F.col("base")), lambda x: x["hit"].rlike("[A-Za-z]")))
        .withColumn("candidates", spans(F.col("matches")))
        .withColumn("tests", F.col("matches.hit"))
    )
    return (
        with_randomness(found, "tests")
        .withColumn("ordered", F.expr("sort_array(transform(tests, x -> x.p_value))"))
        .withColumn(
            "most",  # the largest p-value that is within its share of the false discovery rate
            F.expr(
                f"""coalesce(array_max(filter(transform(ordered,
                (p, k) -> CASE WHEN p <= {FALSE_DISCOVERY_RATE}D * (k + 1) / size(ordered) THEN p END), p -> p IS NOT NULL)), -1D)"""
            ),
        )
        .withColumn(
            "random",
            _let(
                F.col("most"),
                lambda most: F.filter("candidates", lambda _, k: F.col("tests")[k]["p_value"] <= most),
            ),
        )
        .select("doc_id", "text", "base", F.sort_array(F.concat("base", "random")).alias("spans"))
    )


def masked(text: str = "text", spans: str = "spans", mask: str = MASK) -> Column:
    """The text with each span, or run of spans that touch, replaced by ``mask``."""

    # With four bytes for every character, pieces are cut out without counting from the start of the text.
    def piece(wide: Column, start: Column, size: Column) -> Column:
        return F.decode(F.substring(wide, (4 * start + 1).cast("int"), (4 * size).cast("int")), "UTF-32")

    def cut(wide: Column, reach: Column) -> Column:
        def before(x: Column, k: Column) -> Column:
            end = F.coalesce(F.get(reach, k - 1), F.lit(0).cast("bigint"))
            return F.when((k == 0) | (x["start"] > end), F.concat(piece(wide, end, x["start"] - end), F.lit(mask)))

        end = F.array_max(reach)
        return F.concat(F.array_join(F.transform(spans, before), ""), piece(wide, end, F.length(wide) / 4 - end))

    reach = _running(F.transform(spans, lambda x: x["end"]), F.greatest)
    hidden = _let(F.encode(F.col(text), "UTF-32"), lambda wide: _let(reach, lambda x: cut(wide, x)))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(hidden)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and places of known forms, and all spans."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_secrets(read_corpus(spark, root)).select(
        "doc_id",
        *(count(kind) for kind, *_ in FORMS),
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
