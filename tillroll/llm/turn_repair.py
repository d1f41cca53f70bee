"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn, then pairs of a user and
an assistant turn, or no turns at all. A row is at fault if it is blank, if it
repeats an earlier row, or if it ends without closing punctuation (only its
first fault counts). Keeping a row is free, a new role costs 1, deleting it 2
and an inserted empty turn 5; a truncated row that stays adds 5. Blank and
repeated rows must go. Of equally cheap repairs the one whose edit letters
(D, I, K, R) come first in the alphabet wins.

The edits come from a Viterbi search over the role that the repaired
conversation ends with. Its survivors hang on one tree of back pointers;
edits leave the tree as soon as all survivors share them, so a conversation of
any length is read as a stream, and only its undecided end is in memory.

Nulls count as one space, rows of equal turn are ordered by role and text, and
null conversation ids form a conversation of their own. Conversations without
rows aren't returned.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = "\x20\x09\x0A\x0B\x0C\x0D"
CLOSING = ".!?"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: What may follow what, by the initials of roles; "" is the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
#: Two insertions and a deletion lead from any state to what any other allows,
#: so a survivor that costs more than this above the cheapest can't win.
HOPELESS = 2 * INSERT + DELETE
LEGAL = ("su", "ua", "au")
EDIT_SCHEMA = ("conv_id long, turn long, role string, text string, fault string, "
               "edit string, new_role string")
REPORT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                 "cost long, audit string, repaired_sha256 string")
BATCH = 10_000


def steps(initial: str, fault: str | None) -> list[tuple[str, str, int, str, str]]:
    """All ways past one row: (state before, state after, cost, edits, new roles' initials).

    An insertion comes right before the row that follows it, so all survivors
    have passed the same rows and none of their edits begin another's.
    """
    found = []
    for before in FOLLOWS:
        found.append((before, before, DELETE, "D", ""))
        if fault in ("blank", "duplicate"):
            continue
        stay = TRUNCATED if fault == "truncated" else 0
        for inserted in ("", *(c for c in FOLLOWS[before] if c in ROLES)):
            last, paid = inserted or before, stay + INSERT * len(inserted)
            letters = "I" * len(inserted)
            for role in FOLLOWS[last]:
                if role == initial:
                    found.append((before, role, paid, letters + "K", inserted + role))
                elif role in ROLES:
                    found.append((before, role, paid + REROLE, letters + "R", inserted + role))
    return found


class Edit:
    """A node of the tree of back pointers."""

    __slots__ = ("parent", "children", "edits", "roles", "row")

    def __init__(self, parent: Edit | None, edits: str, roles: str, row: tuple | None):
        self.parent, self.children, self.edits, self.roles, self.row = parent, [], edits, roles, row


class Repair:
    """Takes the rows of one conversation in order and gives back their edits."""

    known: dict[tuple, list] = {}

    def __init__(self) -> None:
        self.root = Edit(None, "", "", None)
        #: The best way to each state, in the alphabetical order of all its edits.
        self.survivors = [("", 0, self.root)]

    def add(self, row: tuple, initial: str, fault: str | None) -> Iterator[tuple]:
        """Take the next row; the edits that are now certain."""
        kind = initial if initial in FOLLOWS else "other", fault
        if kind not in self.known:
            self.known[kind] = steps(*kind)
        places = {state: place for place, (state, _, _) in enumerate(self.survivors)}
        best: dict[str, tuple] = {}
        for before, after, cost, edits, roles in self.known[kind]:
            if before in places:
                # Earlier edits decide a tie; how they compare is known from the row before.
                place = places[before]
                way = (self.survivors[place][1] + cost, place, edits, roles)
                if after not in best or way < best[after]:
                    best[after] = way
        old, limit = [node for _, _, node in self.survivors], min(best.values())[0] + HOPELESS
        self.survivors = []
        for after, (cost, place, edits, roles) in sorted(best.items(), key=lambda item: item[1][1:3]):
            if cost > limit:
                continue
            node = Edit(old[place], edits, roles, row)
            old[place].children.append(node)
            self.survivors.append((after, cost, node))
        for node in old:
            self.release(node)
        yield from self.certain()

    def finish(self) -> Iterator[tuple]:
        """The edits of all rows still undecided, now that no more follow."""
        ends = []
        for place, (state, cost, node) in enumerate(self.survivors):
            if state in COMPLETE:
                ends.append((cost, place, "", "", node))
            for role in FOLLOWS[state]:
                if role in COMPLETE:
                    ends.append((cost + INSERT, place, "I", role, node))
        *_, edits, roles, last = min(ends, key=lambda end: end[:3])
        if edits:
            last.children.append(Edit(last, edits, roles, None))
            last = last.children[0]
        for _, _, node in self.survivors:
            if node is not last and node is not last.parent:
                self.release(node)
        yield from self.certain()

    def release(self, node: Edit) -> None:
        """Drop a node without children, and all that only led to it."""
        while not node.children and node.parent is not None:
            node.parent.children.remove(node)
            node = node.parent

    def certain(self) -> Iterator[tuple]:
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            for edit, role in itertools.zip_longest(self.root.edits, self.root.roles):
                yield (None if edit == "I" else self.root.row), edit, role


def first_fault(text: Column, earlier: Column) -> Column:
    """blank, duplicate or truncated; null for a sound row."""
    visible = F.rtrim(text, F.lit(BLANKS))
    return (F.when(visible == "", "blank").when(earlier > 1, "duplicate")
            .when(~F.substring(visible, -1, 1).isin(*CLOSING), "truncated"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit: the row it applies to (nulls for an insertion), its
    fault, the edit's letter and the role it has afterwards (null if deleted).

    `turns` has conv_id, turn, role and text. Each conversation's edits lie in
    one partition, in order.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = (rows.repartition("conv_id").withColumn("_earlier", F.row_number().over(same))
              .withColumn("fault", first_fault(F.col("text"), F.col("_earlier")))
              .sortWithinPartitions("conv_id", "turn", "role", "text", "_earlier"))
    return marked.select("conv_id", "turn", "role", "text", "fault").mapInArrow(edits_of, EDIT_SCHEMA)


def edits_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple]:
        conversation, repair = None, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or row[0] != conversation:
                    if repair is not None:
                        yield from described(conversation, repair.finish())
                    conversation, repair = row[0], Repair()
                yield from described(conversation, repair.add(row, row[2][:1], row[4]))
        if repair is not None:
            yield from described(conversation, repair.finish())

    return in_batches(found(), EDIT_SCHEMA)


def described(conversation: int | None, edits: Iterator[tuple]) -> Iterator[tuple]:
    for row, edit, role in edits:
        kept = row[2] if edit == "K" else ROLES.get(role)
        yield *(row or (conversation, None, None, None, None)), edit, kept


def in_batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of a schema of longs and strings."""
    fields = [field.split() for field in schema.split(", ")]
    kinds = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields])
    while some := list(itertools.islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds.types)], schema=kinds)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (gaps), rows of each
    fault, pairs of neighbouring roles that can't follow each other (illegal),
    the repair's cost and edit letters (audit), and a hash of the repaired
    `role:text` turns joined by line ends."""
    return repair_turns(turns).mapInArrow(reports_of, REPORT_SCHEMA)


def reports_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return in_batches((report(conversation, edits) for conversation, edits in
                       itertools.groupby(rows, key=lambda row: row[0])), REPORT_SCHEMA)


def report(conversation: int | None, edits: Iterator[tuple]) -> tuple:
    faults, illegal, cost, audit = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, []
    first = last = before = None
    distinct, digest, joint = 0, hashlib.sha256(), b""
    for _, turn, role, text, fault, edit, new_role in edits:
        audit.append(edit)
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            initial = role[:1]
            illegal += before is not None and before + initial not in LEGAL
            before = initial
            if turn is not None:
                first, distinct, last = turn if first is None else first, distinct + (turn != last), turn
            if fault:
                faults[fault] += 1
                cost += TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            digest.update(joint + f"{new_role}:{text or ''}".encode())
            joint = b"\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    return conversation, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()
