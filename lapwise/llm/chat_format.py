"""Format conversations for training as text segments with a loss mask.

A :class:`ChatTemplate` defines the turn markers and a finite-state machine whose states are the roles. Each turn is a
transition to that turn's role, and any transition the template does not list is recorded as a fault. Faults do not
stop processing, so a conversation is always formatted in full and the caller decides how to handle them.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapwise.scaling import running

OUT_OF_ORDER = "out_of_order"
UNFINISHED = "unfinished"

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_faults long"
)
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, the role, a newline, the text, ``turn_end`` and ``separator``.

    Both markers and any ``reserved`` strings are escaped in roles and text by inserting a backslash after their first
    character. Literal backslashes are doubled.
    """

    turn_start: str
    turn_end: str
    first_roles: Sequence[str]
    next_roles: Mapping[str, Sequence[str]]
    last_roles: Sequence[str]
    trained_roles: Sequence[str]
    separator: str = "\n"
    reserved: Sequence[str] = ()
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        for control in self.controls:
            if (
                len(control) < 2
                or "\\" in control
                or any(other[0] in control[1:] for other in self.controls)
            ):
                raise ValueError(
                    f"{control!r} is too short, or holds a backslash or the first character of a marker"
                )

    @property
    def controls(self) -> list[str]:
        """All control strings: the turn markers and the reserved strings."""
        return [self.turn_start, self.turn_end, *self.reserved]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``. Reversed by :func:`unescape`."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from ``state`` to ``role`` is valid. The initial state is null."""
        allowed = F.when(state.isNull(), role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            allowed = allowed.when(state == from_role, role.isin(*to_roles))
        return allowed.otherwise(False)


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    reserved=["<|endoftext|>"],
    first_roles=["system", "user"],
    next_roles={
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["tool", "assistant"],
    },
    last_roles=["assistant"],
    trained_roles=["assistant"],
)


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Expand each row of ``conv_id``, ``turn``, ``role`` and ``text`` into header, body and footer segments.

    A segment has ``conv_id``, a zero-based ``position``, ``text``, a ``loss`` flag and a ``fault``. The fault is
    ``out_of_order`` on the header of a turn with an invalid role transition, ``unfinished`` on the footer of a final
    turn whose role cannot end a conversation, and null otherwise. Concatenating the segments by position gives the
    formatted conversation. Even a very large conversation is never collected into a single task.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text, so
    duplicate rows produce duplicate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces no segments.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sort_key = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", role).alias(
        "place"
    )
    numbered_turns = running.add_window_aggregates(
        turns.select("conv_id", sort_key, text),
        ["conv_id"],
        ["place", "text"],
        before={"number": running.count(), "previous": running.max_aggregate("place")},
        overall={"turns": running.count()},
    )
    role = F.col("place.role")
    is_trained = role.isin(*template.trained_roles)
    is_unfinished = (F.col("number") == F.col("turns") - 1) & ~role.isin(
        *template.last_roles
    )
    name = F.replace(template.escape(role), F.lit("\n"), F.lit("\\\n"))

    def make_segment(offset: int, text: Column, loss: Column, fault: Column) -> Column:
        position = (3 * F.col("number") + offset).alias("position")
        return F.struct(
            position,
            text.alias("text"),
            loss.alias("loss"),
            fault.cast("string").alias("fault"),
        )

    header = F.concat(F.lit(template.turn_start), name, F.lit("\n"))
    footer = F.lit(template.turn_end + template.separator)
    segments = F.array(
        make_segment(
            0,
            header,
            F.lit(False),
            F.when(~template.allows(F.col("previous.role"), role), OUT_OF_ORDER),
        ),
        make_segment(1, template.escape(F.col("text")), is_trained, F.lit(None)),
        make_segment(
            2,
            footer,
            is_trained & template.train_on_turn_end,
            F.when(is_unfinished, UNFINISHED),
        ),
    )
    return numbered_turns.select("conv_id", F.inline(segments))


def unescape(text: str) -> str:
    """Undo :meth:`ChatTemplate.escape`."""
    return re.sub(r"(?s)\\(.)", r"\1", text) if "\\" in text else text


class TurnParser:
    """Incrementally parses a formatted conversation into roles and texts, using only the turn markers."""

    def __init__(self, template: ChatTemplate):
        self._end = template.turn_end + template.separator
        self._unread = ""
        self._turn = re.compile(
            rf"(?s){re.escape(template.turn_start)}((?:[^\\\n]|\\.)*)\n(.*)"
        )

    def feed(self, chunk: str) -> list[tuple[str, str]]:
        """Buffer a chunk of text and return ``(role, text)`` for each turn it completes."""
        *complete_turns, self._unread = (self._unread + chunk).split(self._end)
        matches = [self._turn.fullmatch(turn) for turn in complete_turns]
        if not all(matches):
            raise ValueError("the text was not formatted with this template")
        return [(unescape(match[1]), unescape(match[2])) for match in matches]


def compute_round_trip_digests(
    segments: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Hash each formatted conversation so that it can be verified against its original turns.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of the ``n_turns`` turns parsed by
    :class:`TurnParser`. ``loss_sha256`` hashes the ``loss_chars`` unescaped characters that count towards the loss.
    ``formatted_chars`` is the total length. Hashing is order-dependent, so a single task streams each conversation,
    buffering one turn at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        digests = (
            {"conv_id": key, **_digest_conversation(group, template)}
            for key, group in groupby(rows, itemgetter(0))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_batch, schema)

    ordered = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return ordered.select(
        F.col("conv_id").cast("long"), "text", "loss", "fault"
    ).mapInArrow(digest_partition, _DIGEST_SCHEMA)


def _digest_conversation(segments: Iterable[tuple], template: ChatTemplate) -> dict:
    parser = TurnParser(template)
    turns_hash = sha256()
    loss_hash = sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_faults"], 0)
    for _, text, loss, fault in segments:
        counts["formatted_chars"] += len(text)
        counts["n_faults"] += fault is not None
        for role, content in parser.feed(text):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        if loss:
            counts["loss_chars"] += len(content := unescape(text))
            loss_hash.update(content.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
