"""Personal data by bootstrapped contextual extraction, in DataFrame operations only.

Formats with a fixed shape (e-mail and IP addresses, card and phone numbers)
are the seeds. The words around seeds, and the beginnings of tokens, are
patterns; patterns and the tokens they occur with form a graph in which scores
spread for a few rounds. Tokens that strong patterns lead to are identifiers
too, though they have none of the fixed shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.tables import read_table

#: Kinds in the order of their spans. Each pattern finds what the plain form in
#: the comment finds; it only starts where a match can start and never backtracks
#: over long runs.
KINDS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
             r"(?:[A-Za-z0-9.-](?<!\.(?![A-Za-z0-9-])))*+",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[0-9\x20-](?<![\x20-](?![0-9])))++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Tokens with a digit or an @: what may be an identifier. All fixed formats are among them.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
STEP = 200
CONTEXT_CHARS = 40
ROUNDS = 3
LEAST_SUPPORT = 3
LEAST_SCORE = 0.6


def places(text: Column, pattern: str) -> Column:
    """All matches, leftmost and non-overlapping: text, start, end (code points), text before.

    Positions are summed up in steps of ``STEP`` matches, so the work grows
    with the text and not with its square.
    """
    once = lambda value, use: F.transform(F.array(value), use)[0]  # computes value once

    def starts(lengths: Column) -> Column:
        """Where each match starts, from the lengths of each gap and match."""
        steps = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / STEP).cast("int"))
        step = lambda i: F.slice(lengths, i * STEP + 1, F.lit(STEP))
        nothing = F.array().cast("array<int>")
        begin = lambda at: F.struct(at.alias("at"), nothing.alias("starts"))

        def add(done: Column, start: Column, length: Column) -> Column:
            return F.struct((done["at"] + length).alias("at"), F.concat(done["starts"], F.array(start)).alias("starts"))

        totals = F.transform(steps, lambda i: F.aggregate(step(i), F.lit(0), lambda a, x: a + x["gap"] + x["match"]))
        opens = F.aggregate(totals, begin(F.lit(0)), lambda done, n: add(done, done["at"], n), lambda done: done["starts"])
        return F.flatten(F.transform(opens, lambda at, i: F.aggregate(
            step(i), begin(at), lambda done, x: add(done, done["at"] + x["gap"], x["gap"] + x["match"]), lambda done: done["starts"])))

    def placed(x: Column) -> Column:
        lengths = F.transform(x["found"], lambda m, i: F.struct(
            F.length(F.get(x["gaps"], i)).alias("gap"), F.length(m).alias("match")))
        return once(once(lengths, starts), lambda at: F.transform(x["found"], lambda m, i: F.struct(
            m.alias("match"), F.get(at, i).alias("start"), F.right(F.get(x["gaps"], i), F.lit(CONTEXT_CHARS)).alias("before"))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    whole = F.transform(F.array(F.struct(found.alias("found"))), lambda x: F.when(F.size(x["found"]) > 0, F.struct(
        x["found"].alias("found"), F.split(text, pattern, -1).alias("gaps"))))
    return F.flatten(F.transform(F.filter(whole, lambda x: x.isNotNull()), placed))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weigh(d: Column, i: Column) -> Column:
        twice = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    single = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)))
    return F.aggregate(F.transform(single, weigh), F.lit(0), lambda a, d: a + d) % 10 == 0


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    "card": lambda m: F.length(_digits(m)).between(13, 19) & _luhn(_digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}


def _valid(kind: str, found: Column) -> Column:
    return F.filter(found, lambda x: VALID[kind](x["match"]))


def _spans(kind: str) -> Column:
    return F.transform(kind, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["start"] + F.length(x["match"])))


def _discovered(rows: DataFrame) -> DataFrame:
    """Per row, spans of tokens that the pattern graph scores as identifiers."""
    tokens = (rows.select("row", "seeds", F.explode("tokens").alias("t"))
              .withColumn("end", F.col("t.start") + F.length("t.match"))
              .withColumn("seed", F.exists("seeds", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("t.start")))))
    edges = tokens.select("row", "t", "seed", F.xxhash64("t.match").alias("token"), F.explode(F.array(
        F.concat(F.lit("after "), F.lower(F.regexp_extract("t.before", r"(\S++)\s*+$", 1))),
        F.concat(F.lit("begins "), F.regexp_extract("t.match", r"^[^0-9]*", 0)))).alias("pattern")) \
        .where(~F.col("pattern").isin("after ", "begins "))
    scores = edges.groupBy("token", "pattern").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    graph = scores.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = (graph.groupBy("pattern").agg(F.count("*").alias("n"), F.avg("score").alias("strength"))
                    .where(F.col("n") >= LEAST_SUPPORT).select("pattern", "strength"))
        reached = graph.join(patterns, "pattern").groupBy("token").agg(F.max("strength").alias("best"))
        graph = scores.join(reached, "token", "left").select(
            "token", "pattern", "seed", F.greatest("seed", F.coalesce("best", F.lit(0.0))).alias("score"))
    found = graph.groupBy("token").agg(F.max("score").alias("score")).where(F.col("score") >= LEAST_SCORE)
    spans = tokens.where("not seed").withColumn("token", F.xxhash64("t.match")).join(found, "token")
    return spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        F.col("t.start").alias("start"), F.col("end")))).alias("more"))


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every document.

    Returns ``id_col``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_spans`` (spans of the fixed formats) and ``spans`` (with the
    discovered ones, kind ``id``). A span is ``kind:start:end`` in code points,
    end exclusive; spans are comma-joined by kind, then start. NULL and empty
    texts have none. Repeated rows each give a row.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "identifiers")
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = [_valid(kind, places(text, pattern)).alias(kind) for kind, pattern in KINDS.items()]
    docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), *base,
                places(text, TOKEN).alias("tokens")).write.parquet(f"{folder}/found")
    rows = spark.read.parquet(f"{folder}/found")
    ends = F.concat(*[F.transform(k, lambda x: F.struct(x["start"].alias("start"), (x["start"] + F.length(x["match"])).alias("end")))
                      for k in KINDS])
    more = _discovered(rows.where(F.size("tokens") > 0).select("row", "tokens", ends.alias("seeds")))
    spans = F.concat(*[_spans(kind) for kind in KINDS])
    added = F.transform("more", lambda x: F.concat_ws(":", F.lit("id"), x["start"], x["end"]))
    return rows.join(more, "row", "left").select(
        F.col("id").alias(id_col), *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.array_join(spans, ",").alias("base_spans"),
        F.array_join(F.concat(spans, F.coalesce(added, F.array().cast("array<string>"))), ",").alias("spans"))


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents, with a digest of the fixed formats' spans."""
    found = find_identifiers(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
