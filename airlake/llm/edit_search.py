"""The cheapest edits that give a run of chat turns a valid order of roles, by iterative deepening."""

from __future__ import annotations

from functools import lru_cache

#: What the turns so far leave: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow each state, where one has to be put in.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: Edits in the order of the audit's letters: delete, insert, keep, change the role. Where an edit
#: needs a role, the first letter stands for a user, the second for an assistant.
DELETE, INSERT, KEEP, RENAME = "D", "IJ", "K", "RS"
DELETE_COST, INSERT_COST, RENAME_COST, TRUNCATED_COST = 4, 3, 3, 3

#: Turns are coded by one letter: the initial of the role (``o`` for any other role), as a capital
#: if the text is truncated; ``x`` must go.
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: Turns that are searched together; longer conversations are put together from such runs.
RUN_TURNS = 8

#: For each pair of states, before and after some turns: the least cost, and its first edits. These
#: are a text, or a tuple of texts with one for each part of a conversation.
Table = dict[tuple[int, int], tuple[int, str | tuple[str, ...]]]


def _least(code: str) -> int:
    """What a turn costs at least, whatever stands around it."""
    if code == "x":
        return DELETE_COST
    other = RENAME_COST if code in "oO" else 0
    return min(DELETE_COST, other + (TRUNCATED_COST if code.isupper() else 0))


@lru_cache
def _edits(code: str, state: int) -> list[tuple[str, int, bool, int]]:
    """The edits open before a turn: letter, cost, whether it uses up the turn, and the new state."""
    follows = NEXT[state]
    out = [(DELETE, DELETE_COST, True, state), (INSERT[follows == ASSISTANT], INSERT_COST, False, follows)]
    if code != "x":
        extra = TRUNCATED_COST if code.isupper() else 0
        role = ROLES.get(code.lower())
        if role == follows or (role == SYSTEM and state == START):
            out.append((KEEP, extra, True, role))
        out.append((RENAME[follows == ASSISTANT], RENAME_COST + extra, True, follows))
    return out


@lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str, after: int) -> dict[int, tuple[int, str]]:
    """For each state before the turns: the least cost of ending in ``after``, and its edits.

    Of equally cheap edits the first in letter order count. The last edit uses up the last turn.
    States from which no edits lead to ``after`` are left out.

    Iterative-deepening A*: a depth-first search tries the edits in letter order and gives up where
    the cost so far, and the least that the remaining turns cost, exceed a bound. A table keeps what
    a failed state is now known to cost at least, and the next bound is what it says of the first.
    """
    rest = [0] * (len(codes) + 1)
    for i in range(len(codes) - 1, -1, -1):
        rest[i] = rest[i + 1] + _least(codes[i])
    failed = {(len(codes), state): 1 << 30 for state in range(4) if state != after}

    def search(i: int, state: int, left: int) -> str | None:
        if i == len(codes):
            return ""
        least = 1 << 30
        for letter, cost, used, then in _edits(codes[i], state):
            ahead = i + used, then
            if cost + failed.get(ahead, rest[ahead[0]]) <= left:
                found = search(*ahead, left - cost)
                if found is not None:
                    return letter + found
            least = min(least, cost + failed.get(ahead, rest[ahead[0]]))
        failed[i, state] = least
        return None

    out = {}
    for before in range(4):
        if after == START and before != START or after == SYSTEM and before != SYSTEM and (before != START or "s" not in codes.lower()):
            continue
        bound = failed.get((0, before), rest[0])
        while (edits := search(0, before, bound)) is None:
            bound = failed[0, before]
        out[before] = bound, edits
    return out


def run_table(codes: str) -> Table:
    """The cheapest edits of one or more turns between all states."""
    runs = (codes[i : i + RUN_TURNS] for i in range(0, len(codes), RUN_TURNS))
    return joined_tables([{(a, b): found for b in range(4) for a, found in cheapest_edits(run, b).items()} for run in runs])


def joined_tables(tables: list[Table]) -> Table:
    """The cheapest edits of all turns from those of successive runs of turns.

    Edits of one run never begin with other edits of the same run, as all use up the same turns. So
    the first edits in letter order stay the first when more follow.
    """
    while len(tables) > 1:
        tables = [_joined(*pair) if len(pair) > 1 else pair[0] for pair in (tables[i : i + 2] for i in range(0, len(tables), 2))]
    return tables[0]


def _joined(first: Table, second: Table) -> Table:
    table: Table = {}
    for (a, b), (cost, edits) in first.items():
        for c in range(4):
            if (b, c) in second:
                more, later = second[b, c]
                if (a, c) not in table or (cost + more, edits + later) < table[a, c]:
                    table[a, c] = cost + more, edits + later
    return table


#: What has to be put in after the last turn: nothing after an assistant's turn, or if none is left.
ENDINGS: Table = {
    (START, START): (0, ("",)),
    (SYSTEM, ASSISTANT): (2 * INSERT_COST, (INSERT,)),
    (USER, ASSISTANT): (INSERT_COST, (INSERT[1],)),
    (ASSISTANT, ASSISTANT): (0, ("",)),
}


def whole_repair(parts: list[Table]) -> tuple[int, tuple[str, ...]]:
    """The cost of a whole conversation, and the edits of each part, then those after the last turn."""
    parts = [{states: (cost, (edits,)) for states, (cost, edits) in part.items()} for part in parts]
    table = joined_tables([*parts, ENDINGS])
    return min(table[START, end] for end in (START, ASSISTANT) if (START, end) in table)
