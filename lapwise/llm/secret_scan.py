"""Find and redact credentials in texts.

Three regexes match the well-known formats. Secrets in other formats are detected by being incompressible, unlike the
identifiers around them. Zstandard is primed with a dictionary of identifiers and given the surrounding text, and a
candidate's *novelty* is the number of compressed bytes it adds per character.

The dictionary holds the corpus's most frequent identifiers. The rest are allowlisted by a join, with no size limit.
"""

import math
import re
from collections.abc import Callable, Container, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.frames import limit_arrow_batch_size, unique_column_name
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Keywords that indicate a credential, and issuer-specific token prefixes.
_SENSITIVE_WORDS = (
    r"pass(?:word|wd|phrase)|pwd|secret|token|key|o?auth(?:ori[sz]ation|entication)?|bearer|credential|signature|"
    r"session|cookie|salt"
)
_ISSUER_PREFIXES = r"gh[opsu]_|glpat-|xox[abps]-|[rs]k_live_|sk-|AIza|eyJ"
# A word boundary, including those inside snake_case, camelCase and HTTPHeader.
_WORD_BOUNDARY = (
    r"(?:(?<![^\W\d_])|(?![^\W\d_])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]))"
)
_SENSITIVE_COMPOUND = (
    rf"(?:access|api|app|client|private|refresh)?(?:{_SENSITIVE_WORDS})+(?:id|s)?"
)
_SENSITIVE_WORD = re.compile(
    rf"{_WORD_BOUNDARY}(?ai:{_SENSITIVE_COMPOUND}){_WORD_BOUNDARY}"
)
_ISSUER_PREFIX = re.compile(_ISSUER_PREFIXES)
_CANDIDATE_CHARACTER = r"[A-Za-z0-9+/_~!#$%^*-]"
_PRIVATE_KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----\s*+((?:\s*+(?!-----)\S)++)\s*+-----END"
)
# A text that does not match this pattern cannot contain a detectable secret of any kind.
_PREFILTER_PATTERN = (
    f"(?i:{_SENSITIVE_WORDS})|{_ISSUER_PREFIXES}|{_ACCESS_KEY.pattern}|{_HEX.pattern}"
)

# Words commonly used in identifiers and placeholders in code and configuration.
IDENTIFIER_WORDS = """
    access account address admin algorithm api application argument array attribute authentication authorization
    backend base bearer bucket buffer builder cache callback certificate change channel check class client cloud column
    command common config configuration connection constant container content context controller cookie count create
    credential current custom data database debug decode default delete description development directory document
    dummy element enable encode encryption endpoint entry environment error event example exception expire factory
    field file filter format from function generate get global group handler hash header here host identifier identity
    index initial input insert instance integer interface internal invalid item key label length level list load local
    location login manager mapping master maximum message method minimum missing model module name network number
    object option output parameter parse password path payload permission placeholder policy prefix primary private
    process production profile project property provider public query random read record reference refresh region
    register remote replace repository request required reset resolve resource response result sample schema secret
    security server service session setting shared signature signing source state status storage store stream string
    system table target template test timeout token type update user valid value variable verify version with your
""".split()

# Prepended to every compressor input. Any ordinary text of about this length would work.
_COMPRESSION_PREAMBLE = (
    b"a very short input is stored as it is, without entropy coding, and then any name in it would look random. "
    b"with some plain words ahead of it there are always enough letters to learn what ordinary writing costs.\n"
)
# Noise margins: compressed sizes are whole bytes, so a short string can cost this many extra bytes by chance.
# Word-like strings get a larger margin because they are far more common than secrets.
_CHANCE_BYTES, _CHANCE_BYTES_OF_WORDS = 1, 6
_WORDS = re.compile(r"(?:[A-Z]?[a-z]{2,}+|[\W_])++|[A-Z\W_]++")
# Lines of a multiline secret share an alphabet and compress better together, so scale their threshold by this factor.
_LINE_SHARE = 0.8
_MIN_LINE_LENGTH = 24
_LINE_SEPARATOR = re.compile(r"\W++")
_NEXT_LINE = re.compile(
    f"{_LINE_SEPARATOR.pattern}{_CANDIDATE_CHARACTER}{{{_MIN_LINE_LENGTH}}}"
)
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]


class Span(NamedTuple):
    """A secret's location as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Scans a single text for secrets.

    A string of at least ``min_length`` characters is a candidate if it has an issuer prefix, if a sensitive word or a
    novel string occurs within the preceding ``reach`` characters, or if it continues a candidate after a dot or on a
    following line. Detection therefore chains through a secret of any length. A candidate is reported if its novelty is
    at least ``min_novelty``, measured against ``context`` characters on either side. Random strings cost about one byte
    per character, and identifiers about half that.

    The entire body of a private key block is reported if any of its lines is novel. An assignment's span covers only
    its value, or starts at the keyword if ``whole_assignments`` is set.
    """

    def __init__(
        self,
        identifiers: Iterable[str] = (),
        min_novelty: float = 0.7,
        reach: int = 48,
        context: int = 512,
        min_length: int = 8,
        whole_assignments: bool = False,
    ):
        self._assigned_group = 0 if whole_assignments else 2
        self.min_novelty = min_novelty
        self.reach = reach
        self.context = context
        self._candidate = re.compile(f"{_CANDIDATE_CHARACTER}{{{min_length:d},}}=*")
        snake_case = "_".join(IDENTIFIER_WORDS)
        vocabulary = [
            *identifiers,
            snake_case.upper(),
            snake_case.title().replace("_", ""),
            snake_case,
        ]
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(vocabulary).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        # Only the highest compression levels search for matches as short as a word.
        dictionary.precompute_compress(level=19)
        self._compressor = zstandard.ZstdCompressor(
            level=19, dict_data=dictionary, write_content_size=False
        )

    def spans(self, text: str, allowlist: Container[str] = ()) -> list[Span]:
        """Return all secret spans, sorted by start and then by kind (``PATTERN_KINDS``, then ``novel``).

        Spans of different kinds may overlap. Identifiers in ``allowlist`` are never reported as novel.
        """
        assignments = (
            match
            for match in _ASSIGNMENT.finditer(text)
            if len(match[2]) >= _MIN_VALUE_LENGTH
        )
        findings = [
            *(
                Span("assign", *match.span(self._assigned_group))
                for match in assignments
            ),
            *(Span("access", *match.span()) for match in _ACCESS_KEY.finditer(text)),
            *(Span("hex", *match.span()) for match in _HEX.finditer(text)),
            *self._novel_spans(text, allowlist),
        ]
        return sorted(findings, key=lambda span: span.start)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that ``text[start:end]`` adds to its context, net of a noise margin.

        Other occurrences are removed from the context first, or a repeated secret would compress against its own copy.
        """
        candidate = text[start:end]
        width = self.context + end - start
        before = text[max(start - width, 0) : start].replace(
            candidate, "\0" * len(candidate)
        )[-self.context :]
        after = text[end : end + width].replace(candidate, "\0" * len(candidate))[
            : self.context
        ]
        context_text = (after + before).replace("\0", "")
        # All-uppercase text carries no more information than lowercase, but it is rarer and so compresses worse.
        case_variants = (
            [candidate, candidate.lower()] if candidate.isupper() else [candidate]
        )
        cost_with_candidate = min(
            self._cost(context_text + variant) for variant in case_variants
        )
        noise_margin = (
            _CHANCE_BYTES_OF_WORDS if _WORDS.fullmatch(candidate) else _CHANCE_BYTES
        )
        return (cost_with_candidate - self._cost(context_text) - noise_margin) / len(
            candidate
        )

    def redact(
        self, text: str, placeholder: str, allowlist: Container[str] = ()
    ) -> str:
        """Replace each secret with ``placeholder``, merging overlapping spans."""
        parts, cursor = [], 0
        for span in self.spans(text, allowlist):
            if span.start >= cursor:
                parts += [text[cursor : span.start], placeholder]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    def _novel_spans(self, text: str, allowlist: Container[str]) -> Iterator[Span]:
        cursor = 0
        for start, end in (
            block.span(1) for block in _PRIVATE_KEY_BLOCK.finditer(text)
        ):
            lines = self._candidate.finditer(text, start, end)
            if any(
                self.novelty(text, *line.span()) >= self.min_novelty * _LINE_SHARE
                for line in lines
            ):
                yield from self._novel_strings(text, cursor, start, allowlist)
                yield Span("novel", start, cursor := end)
        yield from self._novel_strings(text, cursor, len(text), allowlist)

    def _novel_strings(
        self, text: str, scan_start: int, scan_end: int, allowlist: Container[str]
    ) -> Iterator[Span]:
        previous, novel_end = None, -math.inf
        for match in self._candidate.finditer(text, scan_start, scan_end):
            start, end = match.span()
            is_continuation = previous is not None and _is_continuation(previous, match)
            if (
                is_continuation
                or start - novel_end <= self.reach
                or self._is_announced(match)
            ):
                previous = match
                is_multiline = end - start >= _MIN_LINE_LENGTH and (
                    is_continuation or _NEXT_LINE.match(text, end)
                )
                threshold = self.min_novelty * (_LINE_SHARE if is_multiline else 1)
                if (
                    match[0] not in allowlist
                    and self.novelty(text, start, end) >= threshold
                ):
                    yield Span("novel", start, novel_end := end)

    def _is_announced(self, match: re.Match) -> bool:
        lookback_range = max(match.start() - self.reach, 0), match.start()
        return bool(
            _ISSUER_PREFIX.match(match[0])
            or _SENSITIVE_WORD.search(match.string, *lookback_range)
        )

    def _cost(self, text: str) -> int:
        return len(self._compressor.compress(_COMPRESSION_PREAMBLE + text.encode()))


def find_common_identifiers(
    documents: DataFrame, text_col: str = "text", min_documents: int = 3
) -> DataFrame:
    """Return each snake_case or camelCase ``name`` found in at least ``min_documents``, with its document ``count``.

    Only identifiers made of whole words qualify, so a widely copied secret does not get allowlisted.
    """
    pattern = r"\b[A-Za-z][a-z]{2,15}+(?:_[a-z]{2,15}+|[A-Z][a-z]{2,15}+)++\b"
    names = documents.select(
        F.explode(
            F.array_distinct(F.regexp_extract_all(text_col, F.lit(pattern), 0))
        ).alias("name")
    )
    return materialize(
        names.groupBy("name").count().filter(F.col("count") >= min_documents)
    )


def find_secrets(
    documents: DataFrame,
    text_col: str = "text",
    names: DataFrame | None = None,
    max_dictionary_names: int = 2000,
    **options,
) -> DataFrame:
    """Add ``secrets``: each full text's :meth:`SecretScanner.spans`, as structs of ``kind``, ``start`` and ``end``.

    Identifiers in ``names``, from :func:`find_common_identifiers`, are never reported as novel, and the
    ``max_dictionary_names`` most frequent also prime the compressor. ``options`` are passed to :class:`SecretScanner`.
    Null and empty texts have no spans, and empty input gives empty output. All rows are preserved, including
    duplicates, as are all columns except an existing ``secrets``, which is overwritten.
    """
    create_scanner = _scanner_factory(names, max_dictionary_names, options)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner = create_scanner()
        for texts, allowlists in batches:
            findings = [[] for _ in range(len(texts))]
            for row in np.flatnonzero(_matches_prefilter(texts)):
                findings[row] = scanner.spans(
                    texts[row].as_py(), set(allowlists[row].as_py() or ())
                )
            yield pa.array(findings, pa.list_(pa.struct(_SPAN_FIELDS)))

    return _add_scan_result(
        documents, "secrets", find_spans, text_col, names, create_scanner
    )


def redact_secrets(
    documents: DataFrame,
    text_col: str = "text",
    names: DataFrame | None = None,
    max_dictionary_names: int = 2000,
    placeholder: str = "<redacted>",
    **options,
) -> DataFrame:
    """Redact the secrets that :func:`find_secrets` detects. Null texts, clean texts and other columns are unchanged."""
    create_scanner = _scanner_factory(names, max_dictionary_names, options)

    @F.arrow_udf("string")
    def redact_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        scanner = create_scanner()
        for texts, allowlists in batches:
            needs_scan = _matches_prefilter(texts)
            rows_to_scan = zip(
                texts.filter(needs_scan).to_pylist(),
                allowlists.filter(needs_scan).to_pylist(),
            )
            redacted = [
                scanner.redact(text, placeholder, set(allowlist or ()))
                for text, allowlist in rows_to_scan
            ]
            yield pc.replace_with_mask(
                texts, needs_scan, pa.array(redacted, texts.type)
            )

    return _add_scan_result(
        documents, text_col, redact_texts, text_col, names, create_scanner
    )


def _is_continuation(previous: re.Match, current: re.Match) -> bool:
    """Return whether ``current`` continues ``previous``, either after a dot or on a following line."""
    separator = _LINE_SEPARATOR.fullmatch(
        previous.string, previous.end(), current.start()
    )
    return bool(separator) and (
        separator[0] == "." or len(previous[0]) >= _MIN_LINE_LENGTH
    )


def _scanner_factory(
    names: DataFrame | None, max_dictionary_names: int, options: dict
) -> Callable[[], SecretScanner]:
    top_names = (
        []
        if names is None
        else names.orderBy(F.desc("count"), "name").take(max_dictionary_names)
    )
    identifiers = [*options.get("identifiers", ()), *(row.name for row in top_names)]
    return lambda: SecretScanner(**options | {"identifiers": identifiers})


def _add_scan_result(
    documents: DataFrame,
    result_col: str,
    scan_udf: Callable[[str, Column], Column],
    text_col: str,
    names: DataFrame | None,
    create_scanner: Callable[[], SecretScanner],
) -> DataFrame:
    """Apply ``scan_udf`` to each text, with an allowlist of its novel strings that appear in ``names``.

    A first pass finds these strings. They are rare, so their table is usually small enough to join without shuffling
    the texts.
    """

    def extract_novel_strings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scanner = create_scanner()
        schema = pa.schema({"digest": pa.int64(), "name": pa.string()})
        for batch in batches:
            findings = [
                {"digest": row["digest"], "name": row["text"][span.start : span.end]}
                for row in batch.filter(_matches_prefilter(batch["text"])).to_pylist()
                for span in scanner.spans(row["text"])
                if span.kind == "novel"
            ]
            yield pa.RecordBatch.from_pylist(findings, schema)

    if names is None or names.isEmpty():
        return documents.withColumn(
            result_col, scan_udf(text_col, F.lit(None).cast("array<string>"))
        )
    digest_col = unique_column_name(documents, "digest")
    allowlist_col = unique_column_name(documents, "known")
    texts = documents.select(
        F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text")
    )
    allowlisted = join_summary(
        texts.mapInArrow(extract_novel_strings, "digest long, name string"),
        names.select("name"),
        "name",
    )
    with limit_arrow_batch_size(documents.sparkSession):
        allowlists = materialize(
            allowlisted.groupBy("digest")
            .agg(F.collect_set("name"))
            .toDF(digest_col, allowlist_col)
        )
    with_allowlists = join_summary(
        documents.withColumn(digest_col, F.xxhash64(text_col)),
        allowlists,
        digest_col,
        "left",
    )
    return with_allowlists.withColumn(
        result_col, scan_udf(text_col, F.col(allowlist_col))
    ).drop(digest_col, allowlist_col)


def _matches_prefilter(texts: pa.Array) -> pa.BooleanArray:
    """Flag texts that may contain a secret in a single regex pass, so most texts skip the slower Python scan."""
    return pc.fill_null(pc.match_substring_regex(texts, _PREFILTER_PATTERN), False)
