"""Report queries over a directory of corpus tables, one per operator. Each returns one row per input row unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_table, checkpoint
from tallyhouse.llm.credentials import CREDENTIAL_RULES, find_credentials
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.embedding_duplicates import find_embedding_duplicates
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.lexical_index import build_index
from tallyhouse.llm.lexical_search import search
from tallyhouse.llm.license_templates import FAMILY_NAME_TEMPLATES
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.personal_data import PII_KINDS, find_personal_data
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.spans import total_span_length, format_spans
from tallyhouse.llm.tokens import tokenize
from tallyhouse.llm.url_reputation import UrlRule, classify_urls, extract_path
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.llm.whitening import fit_whitening, identity_error, whiten
from tallyhouse.operators.relational import aggregate, with_columns, project

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's number of same-label neighbours at a cosine threshold of 0.93, and its duplicate group."""
    duplicates = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return duplicates.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with the benchmark, and which items match."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return project(
        contamination,
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256)",
        contaminated="contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's emails, IP addresses, card numbers and phone numbers: rule match counts and all spans."""
    findings = with_columns(
        find_personal_data(_read_texts(spark, data_dir)),
        base="filter(personal_data, s -> s.is_seed)",
    )
    return _build_span_report(
        findings, "personal_data", [kind.name for kind in PII_KINDS]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to its host's share of toxic or low-quality pages.

    A page inherits the labels of the document whose id is the last number in its path.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = aggregate(
        read_table(spark, data_dir, "labels"),
        ["doc_id"],
        is_bad="bool_or(toxic = 1 OR quality = 0)",
    )
    last_number = (
        f"reverse(regexp_extract(reverse({extract_path('url')}), '[0-9]+', 0))"
    )
    url_doc_ids = project(
        pages.select("url").distinct(),
        "url",
        doc_id=f"try_cast({last_number} AS BIGINT)",
    )
    classified = classify_urls(pages, url_doc_ids.join(labels, "doc_id"), URL_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "n_labelled",
        "bad_share",
        "bad_share_low",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    split_docs = project(
        docs, "doc_id", "text", "lang", held_out="crc32(string(doc_id)) % 3 <=> 1"
    )
    model = train_language_model(split_docs.filter("NOT held_out"))
    return identify_languages(split_docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and where it names the three common license families."""
    findings = with_columns(
        find_licenses(_read_texts(spark, data_dir)),
        base=f"filter(licenses, place -> place.template < {len(FAMILY_NAME_TEMPLATES)})",
    )
    return project(
        findings,
        "doc_id",
        "n_words",
        n_base="bigint(size(base))",
        first_word="bigint(array_min(base.start))",
        last_word="bigint(array_max(base.start))",
        base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
        labels="array_join(sort_array(array_distinct(licenses.label)), ',')",
        score="coalesce(array_max(licenses.score), 0D)",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 100-byte substring that occurs earlier in the corpus."""
    return project(
        remove_repeats(_read_texts(spark, data_dir)),
        "doc_id",
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_removed=total_span_length("removed"),
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept_bytes, 256)",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token ids, and whether they round-trip to its text."""
    return tokenize(_read_texts(spark, data_dir), Vocabulary.load())


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using word bigrams and a Jaccard threshold of 0.8."""
    duplicates = find_near_duplicates(_read_texts(spark, data_dir), shingle_words=2)
    return duplicates.select("doc_id", "n_shingles", "component_id", "kept")


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials: counts of standalone matches, and all spans."""
    findings = with_columns(
        find_credentials(_read_texts(spark, data_dir)),
        base="filter(credentials, s -> NOT s.is_weak)",
    )
    return _build_span_report(
        findings,
        "credentials",
        [rule.kind for rule in CREDENTIAL_RULES if not rule.needs],
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid vector's whitened coordinate on each of the top 32 components, and the whitening error.

    ``deviation`` is null where it overflows 64 bits, which happens from a few tens of millions of vectors on.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    whitened = checkpoint(whiten(vectors, model).drop("embedding"))
    explained_literals = ", ".join(f"{ratio!r}D" for ratio in model.explained.tolist())
    return project(
        whitened.selectExpr(
            "vec_id", "deviation", "posexplode(whitened) AS (axis, coordinate)"
        ),
        "vec_id",
        component="axis + 1",
        n=f"{model.n}L",
        deviation="try_cast(deviation AS BIGINT)",
        whitened="coordinate",
        explained=f"CAST(array({explained_literals}) AS ARRAY<DOUBLE>)[axis]",
        identity_error=f"{identity_error(whitened)!r}D",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, with their ranks and scores."""
    return search(
        checkpoint(build_index(_read_texts(spark, data_dir))),
        read_table(spark, data_dir, "benchmark"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shuffled shards, with a size and checksum that readers can verify.

    A record's size is its text's bytes plus 8 for the length field. Shards are balanced by ``rows``, and
    changing the shard count reassigns all rows, so ``grown_shard`` is always null.
    """
    content_expr = "binary(coalesce(text, ''))"
    records = project(
        _read_texts(spark, data_dir),
        "doc_id",
        size=f"length({content_expr}) + 8L",
        text_crc32=f"crc32({content_expr})",
    )
    sharded = with_columns(
        assign_shards(records, shards=24), law="'rows'", grown_shard="int(NULL)"
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "row_number",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(
    findings: DataFrame, spans_column: str, kinds: list[str]
) -> DataFrame:
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(base, s -> s.kind = '{kind}')))"
        for kind in kinds
    }
    return project(
        findings,
        "doc_id",
        **count_exprs,
        base_sha256=f"sha2({format_spans('base')}, 256)",
        spans=format_spans(spans_column),
    )
