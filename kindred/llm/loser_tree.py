"""Merging of sorted runs of byte strings without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterator


def front_code(keys: list[bytes]) -> list[int]:
    """The length of the prefix that each sorted key shares with the key before it."""
    return [0, *(shared_prefix(a, b, 0) for a, b in zip(keys, keys[1:], strict=False))][: len(keys)]


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix of ``a`` and ``b``, at least ``known`` of which is common."""
    end = min(len(a), len(b))
    x = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (x.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[bytes, int, int, int]]:
    """Merge sorted runs of (keys, prefix lengths); yields (key, shared, run, place in run).

    ``shared`` is the length of the prefix in common with the key yielded before.
    Every waiting key knows how much it shares with the last winner: of two keys
    the one that shares more comes first, and only equal lengths need a look at
    the bytes behind them.
    """
    size = 1
    while size < len(runs):
        size *= 2
    place = [0] * size
    keys: list[bytes | None] = [run[0][0] if run[0] else None for run in runs] + [None] * (size - len(runs))
    shared = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's ``shared`` becomes what it has in common with the winner."""
        x, y = keys[a], keys[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = shared_prefix(x, y, shared[a])
        if common == len(x) or common < len(y) and x[common] < y[common]:
            shared[b] = common
            return a, b
        shared[a] = common
        return b, a

    def start(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(start(2 * node), start(2 * node + 1))
        return winner

    winner = start(1) if size > 1 else 0
    while (key := keys[winner]) is not None:
        at = place[winner]
        yield key, shared[winner], winner, at
        run_keys, prefixes = runs[winner]
        at = place[winner] = at + 1
        if at < len(run_keys):
            keys[winner], shared[winner] = run_keys[at], prefixes[at]
        else:
            keys[winner] = None
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
