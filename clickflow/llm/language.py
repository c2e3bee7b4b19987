"""Language identification that weighs all evidence about a text by Bayes' rule.

Letter trigrams of the text give the likelihood of each language.  It is combined with the language
that the markup declares, the suffix of the address, and a prior of the host.  Hosts with few texts
lean on the prior of their domain, and domains on that of the whole corpus.  All of these weights
are learned by grouped aggregation over the given rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import stored
from clickflow.llm.words import WORD_BYTES, text_bytes, text_parts
from clickflow.session import work_dir
from clickflow.tables import load

#: A declared tag names a language of the corpus from this number and share of tagged texts on.
LEAST_TEXTS = 5
LEAST_SHARE = 0.001
#: Told apart where no language has been declared often enough.
COMMON_LANGUAGES = ("de", "en", "es", "fr")
#: Given to texts that resemble none of the languages.
UNKNOWN = "und"
TRIGRAM_BITS = 14
#: Neighbouring trigrams overlap, so each counts for this part of an independent observation.
TRIGRAM_WEIGHT = 0.2
UNKNOWN_PRIOR = 1e-6
#: Texts that a prior of the level above counts for, and the count added to every kind of evidence.
SMOOTHING = 5.0
MIN_PROBABILITY = 0.5
#: Numbers, keys and addresses say nothing about a language, so digits separate words here.
LETTERS = bytes(32 if 0x30 <= b <= 0x39 else b for b in WORD_BYTES)
#: Names that hardly any table has.
_KEY = ["language judged id", "language judged text"]
_MARKUP = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", re.S | re.I)


def _trigrams(text: bytes, markup: bool) -> np.ndarray:
    """Hashed trigrams of the words of a UTF-8 text, with one space between words."""
    if markup:
        text = _MARKUP.sub(b" ", text)
    plain = np.frombuffer(b" " + b" ".join(text.translate(LETTERS).split()) + b" ", dtype=np.uint8)
    plain = plain.astype(np.uint32)
    codes = (plain[:-2] << 16 | plain[1:-1] << 8 | plain[2:]) if len(plain) > 2 else plain[:0]
    return codes * np.uint32(2654435761) >> np.uint32(32 - TRIGRAM_BITS)


def _plain_tag(declared: Column) -> Column:
    return F.lower(F.regexp_extract(F.trim(declared), "^[A-Za-z]+", 0))


def declared_languages(rows: DataFrame) -> tuple[str, ...]:
    """The languages that texts declare often enough to learn them (at most 1 / ``LEAST_SHARE``)."""
    counts = stored(rows.groupBy(_plain_tag(F.col("declared")).alias("tag")).count().filter("tag != ''"), "language-tags")
    least = LEAST_SHARE * (counts.agg(F.sum("count")).first()[0] or 0)
    found = counts.filter(F.col("count") >= F.lit(max(LEAST_TEXTS, least))).select("tag").collect()
    return tuple(sorted(r.tag for r in found)) or COMMON_LANGUAGES


def language_tag(declared: Column, languages: tuple[str, ...]) -> Column:
    """Number of the declared language among ``languages``, their count if it is none of them, or null."""
    tag = _plain_tag(declared)
    place = F.array_position(F.array(*map(F.lit, languages)), tag).cast("int") - 1
    return F.when(F.length(tag) > 0, F.when(place >= 0, place).otherwise(len(languages)))


def trigram_model(rows: DataFrame, languages: tuple[str, ...], markup: bool) -> np.ndarray:
    """Log-probability of each trigram in each language, and at last in unknown text.

    Counted over all rows whose declared language (column ``tag``) is one of ``languages``; a few
    wrong declarations do no harm.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), 1 << TRIGRAM_BITS), dtype=np.int64)
        for batch in batches:
            for rows in text_parts(batch, "text"):
                for tag, text in zip(rows.column("tag").to_pylist(), text_bytes(rows.column("text"))):
                    seen[tag] += np.bincount(_trigrams(text, markup), minlength=seen.shape[1])
        tag, trigram = np.nonzero(seen)
        yield pa.record_batch([pa.array(tag.astype(np.int32)), pa.array(trigram.astype(np.int32)),
                               pa.array(seen[tag, trigram])], ["tag", "trigram", "n"])

    known = rows.filter(F.col("tag") < len(languages)).select("tag", "text")
    counts = (known.mapInArrow(count, "tag int, trigram int, n long").groupBy("tag", "trigram")
              .agg(F.sum("n").alias("n")).toArrow())
    table = np.full((len(languages) + 1, 1 << TRIGRAM_BITS), 0.5)
    table[counts.column("tag").to_numpy(), counts.column("trigram").to_numpy()] += counts.column("n").to_numpy()
    table[-1] = 1
    # Unknown text spreads over the trigrams that any language uses, and a few more.
    table /= table.sum(1, keepdims=True)
    table[-1] = 1 / max(1000, int((table[:-1] > table[:-1].min(1, keepdims=True)).any(0).sum()))
    return np.log(table).astype(np.float32)


def _likelihoods(model: np.ndarray, text: bytes, markup: bool) -> np.ndarray:
    return model[:, _trigrams(text, markup)].sum(1, dtype=np.float64) * TRIGRAM_WEIGHT


def weigh_evidence(rows: DataFrame, keys: list[str], languages: tuple[str, ...] | None = None,
                   markup: bool = False) -> DataFrame:
    """Language of every row by all its evidence: ``keys``, ``language``, ``probability``, ``text_language``.

    ``rows`` has the ``keys``, ``text``, ``declared`` (a language tag), ``host``, ``domain`` and
    ``suffix``; any of them may be null and then says nothing.  Rows stay apart even when their keys
    repeat.  A row whose text has no words is judged by the rest of its evidence; text that resembles
    no language is ``und``.  Without ``languages``, those that the rows declare are told apart.
    """
    spark = rows.sparkSession
    languages = languages or declared_languages(rows)
    size = len(languages) + 1
    rows = rows.withColumn("tag", language_tag(F.col("declared"), languages))
    shared = spark.sparkContext.broadcast(trigram_model(rows, languages, markup))
    kept = [*keys, "host", "domain", "suffix", "tag"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prior = np.log([(1 - UNKNOWN_PRIOR) / len(languages)] * len(languages) + [UNKNOWN_PRIOR])
        for batch in batches:
            logs = np.array([_likelihoods(shared.value, t, markup) for part in text_parts(batch, "text")
                             for t in text_bytes(part.column("text"))])
            logs = logs.reshape(-1, size)
            odds = np.exp(logs + prior - (logs + prior).max(1, keepdims=True)) if len(logs) else logs
            share = odds / odds.sum(1, keepdims=True)
            vectors = [pa.array(list(v), pa.list_(pa.float64())) for v in (logs, share)]
            yield pa.record_batch([*(batch.column(c) for c in kept), *vectors], [*kept, "logs", "share"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(kept).schema)
    folder = work_dir(spark, "language-evidence")
    (rows.select(*kept, "text").mapInArrow(read, f"{fields}, logs array<double>, share array<double>")
     .write.parquet(folder))
    evidence = spark.read.parquet(folder)

    each = range(size)
    total = F.array(*[F.sum(F.col("share")[i]) for i in each]).alias("n")
    tags = {r.tag: r.n for r in evidence.groupBy("tag").agg(total).collect()}  # at most one row per language
    tag_counts = np.array([tags.get(t) or [0.0] * size for t in range(size)]) + SMOOTHING / size
    overall = np.array(list(tags.values())).reshape(-1, size).sum(0) + [*[SMOOTHING] * len(languages), UNKNOWN_PRIOR]
    overall = (overall / overall.sum()).tolist()
    tag_logs = np.log(tag_counts / tag_counts.sum(0)).tolist()

    vector = lambda values: F.array(*[F.lit(float(v)) for v in values])
    plus = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    amount = lambda n: F.aggregate(n, F.lit(0.0), lambda a, x: a + x)

    def prior(counts: Column, above: Column) -> Column:
        """Share of each language, as if ``above`` had been seen in ``SMOOTHING`` further texts."""
        return F.zip_with(counts, above, lambda n, p: (F.greatest(n, F.lit(0.0)) + SMOOTHING * p)
                          / (amount(counts) + SMOOTHING))

    hosts = evidence.filter("host is not null").groupBy("host", "domain", "suffix").agg(total)
    summed = F.array(*[F.sum(F.col("n")[i]) for i in each])
    domains = hosts.groupBy("domain").agg(summed.alias("of_domain"))
    suffixes = hosts.filter("suffix is not null").groupBy("suffix").agg(summed.alias("of_suffix"))
    # How much likelier a suffix makes each language than the corpus does.
    by_suffix = F.zip_with(prior(F.col("of_suffix"), vector(overall)), vector(overall), lambda p, q: F.log(p / q))
    known = (hosts.join(domains, hosts.domain.eqNullSafe(domains.domain)).drop(domains.domain)
             .join(suffixes, "suffix", "left")
             .select("host", F.col("domain").alias("of"), F.col("suffix").alias("under"), "n",
                     prior(F.col("of_domain"), vector(overall)).alias("above"),
                     F.coalesce(by_suffix, vector([0.0] * size)).alias("by_suffix")))
    joined = evidence.join(known.withColumnRenamed("host", "_host"), F.expr(
        "host = _host and domain <=> of and suffix <=> under"), "left")
    # A text's own share is taken out of its host's counts.
    others = F.zip_with("n", "share", lambda n, s: n - s)
    by_host = F.transform(F.coalesce(prior(others, F.col("above")), vector(overall)), lambda p: F.log(p))
    by_tag = F.element_at(F.array(*map(vector, [*tag_logs, [0.0] * size])), F.coalesce("tag", F.lit(size)) + 1)
    logs = plus(plus(F.col("logs"), by_tag), plus(by_host, F.coalesce("by_suffix", vector([0.0] * size))))
    names = F.array(*map(F.lit, [*languages, UNKNOWN]))
    best = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    return (joined.withColumn("all", logs)
            .select(*keys, best(F.col("all")).alias("language"),
                    (1 / amount(F.transform("all", lambda x: F.exp(x - F.array_max("all"))))).alias("probability"),
                    best(F.col("share")).alias("text_language")))


def page_languages(pages: DataFrame, languages: tuple[str, ...] | None = None) -> DataFrame:
    """Language of every web page (``page_id``, ``url``, ``html``).

    Null or empty pages and addresses are judged by what is left, at last by the corpus as a whole.
    """
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]+)", 1))
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("html").cast("string").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([A-Za-z-]+)", 1).alias("declared"),
        F.when(F.length(host) > 0, host).alias("host"))
    rows = rows.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    return weigh_evidence(rows, ["page_id"], languages, markup=True)


def keep_known_languages(docs: DataFrame, languages: tuple[str, ...] | None = None,
                         least: float = MIN_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages`` with a probability of ``least`` or more.

    Without ``languages``, all that documents declare often enough are kept.

    Documents have ``doc_id``, ``text``, ``lang`` (declared) and ``source`` (used as host).  Rejected
    rows are taken out by id and text, so a repeated or missing id rejects no other document.
    """
    nothing = F.lit(None).cast("string")
    key = lambda docs: [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(_KEY[0]), F.xxhash64("text").alias(_KEY[1])]
    rows = docs.select(*key(docs), F.col("text"), F.col("lang").alias("declared"), F.col("source").alias("host"),
                       nothing.alias("domain"), nothing.alias("suffix"))
    judged = weigh_evidence(rows, _KEY, languages)
    rejected = judged.filter((F.col("language") == UNKNOWN) | (F.col("probability") < least)).select(_KEY).distinct()
    columns = docs.columns
    return docs.select("*", *key(docs)).join(rejected, _KEY, "left_anti").select(columns)


def page_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language, its probability and the language of the text alone, for every web page."""
    return page_languages(load(spark, data_dir, "pages"))
