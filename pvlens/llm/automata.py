"""Find words one edit apart by composing minimised acceptors, in numpy.

An :class:`Acceptor` holds words of one length, in groups that each begin at an initial
state of their own.  Beginnings that leave the same endings share a state.  Composing
two acceptors with a one-edit transducer walks both side by side: along equal letters,
over one replaced or inserted letter, and along equal letters again.  State pairs that
cannot reach the end are left out before any word is spelled out.
"""

from __future__ import annotations

import numpy as np

from pvlens.llm.bytesops import mix

_LETTER = np.uint64(0x9E3779B97F4A7C15)


def _ranges(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and value of every number in ``count`` consecutive ones from ``begin`` on."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, begin[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


class Acceptor:
    """The words of ``letters``, one row each, sorted and distinct within their ``groups``.

    ``letters`` holds numbers below ``alphabet``.  Level ``t`` lists the states after
    ``t`` letters: their arcs in order of ``key`` (state and letter), the next level's
    state ``to`` and how many rows lie before those of the arc, ``skip``.
    """

    def __init__(self, groups: np.ndarray, letters: np.ndarray, alphabet: int):
        self.width, self.alphabet = letters.shape[1], alphabet
        endings = [np.zeros(len(letters), np.uint64)]
        for t in range(self.width - 1, -1, -1):
            endings.append(mix(endings[-1] * _LETTER + letters[:, t].astype(np.uint64) + np.uint64(1)))
        new = np.diff(groups, prepend=groups[:1] - 1) != 0
        self.groups, self.levels, self.sizes = groups[new], [], []
        before = None
        for t in range(self.width + 1):
            starts = np.flatnonzero(new)
            shared = np.add.reduceat(endings[self.width - t], starts) if len(starts) else np.zeros(0, np.uint64)
            _, first, states = np.unique(shared, return_index=True, return_inverse=True)
            if before is None:
                self.roots, self.root_rows = states, starts
            else:
                parents, parent_first, parent_states = before
                parent = np.searchsorted(parents, starts, "right") - 1
                own = parent_first[parent_states[parent]] == parent
                key = parent_states[parent[own]] * alphabet + letters[starts[own], t - 1]
                order = np.argsort(key, kind="stable")
                self.levels.append((key[order], states[own][order], (starts[own] - parents[parent[own]])[order]))
            self.sizes.append(len(first))
            before = starts, first, states
            if t < self.width:
                new = new | (np.diff(letters[:, t], prepend=-1) != 0)

    def arcs(self, t: int, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First arc and number of arcs of each state."""
        key = self.levels[t][0]
        begin = np.searchsorted(key, states * self.alphabet)
        return begin, np.searchsorted(key, (states + 1) * self.alphabet) - begin


def _same_letter(a: Acceptor, b: Acceptor, t: int, u: int, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Follow every letter that leads on both from ``x`` (level ``t`` of ``a``) and ``y`` (level ``u`` of ``b``).

    Returns the pair's index, both next states and both row offsets.
    """
    x_begin, x_count = a.arcs(t, x)
    y_begin, y_count = b.arcs(u, y)
    from_x, from_y = (a, a.levels[t], x, x_begin, x_count), (b, b.levels[u], y, y_begin, y_count)
    few, found = x_count <= y_count, []
    # The state with fewer arcs leads; the other one is looked up.
    for at, leader, follower in ((np.flatnonzero(few), from_x, from_y), (np.flatnonzero(~few), from_y, from_x)):
        one, (key, to, skip), _, begin, count = leader
        other, (other_key, other_to, other_skip), states, _, _ = follower
        owner, arc = _ranges(begin[at], count[at])
        owner = at[owner]
        wanted = states[owner] * other.alphabet + key[arc] % one.alphabet
        place = np.minimum(np.searchsorted(other_key, wanted), max(len(other_key) - 1, 0))
        both = other_key[place] == wanted if len(other_key) else np.zeros(len(wanted), bool)
        owner, arc, place = owner[both], arc[both], place[both]
        led, followed = (to[arc], skip[arc]), (other_to[place], other_skip[place])
        (to_x, skip_x), (to_y, skip_y) = (led, followed) if leader is from_x else (followed, led)
        found.append((owner, to_x, to_y, skip_x, skip_y))
    return tuple(map(np.concatenate, zip(*found)))


def _other_letter(a: Acceptor, t: int, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every two different letters that lead on from one state: the transducer's replacement."""
    begin, count = a.arcs(t, x)
    owner, arc = _ranges(begin, count)
    pair, second = _ranges(arc + 1, (begin + count)[owner] - arc - 1)
    _, to, skip = a.levels[t]
    first = arc[pair]
    return owner[pair], to[first], to[second], skip[first], skip[second]


def _extra_letter(b: Acceptor, t: int, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every letter that leads on from ``y`` alone: the transducer's insertion."""
    owner, arc = _ranges(*b.arcs(t, y))
    _, to, skip = b.levels[t]
    return owner, x[owner], to[arc], np.zeros(len(arc), np.int64), skip[arc]


def _spelled(items: tuple[np.ndarray, ...], links: tuple[np.ndarray, ...], live: np.ndarray) -> tuple[np.ndarray, ...]:
    """Follow the links that stay live: ``items`` are (pair, row of a, row of b), ``links`` are sorted by their source."""
    source, target, skip_a, skip_b = (x[live[links[1]]] for x in links)
    begin = np.searchsorted(source, items[0])
    owner, link = _ranges(begin, np.searchsorted(source, items[0], "right") - begin)
    return target[link], items[1][owner] + skip_a[link], items[2][owner] + skip_b[link]


def one_edit_pairs(a: Acceptor, b: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose words share a group and differ by one edit.

    With ``a`` itself as ``b``, the edit is a replaced letter and each pair comes once.
    Otherwise the words of ``b`` are one letter longer, and the edit inserts it.
    """
    inserts = b.width - a.width
    _, i, j = np.intersect1d(a.groups, b.groups, assume_unique=True, return_indices=True)
    place = (a.roots[i], b.roots[j], a.root_rows[i], b.root_rows[j])
    nothing = (np.zeros(0, np.int64),) * 5

    # Forwards: the state pairs that equal letters reach after an edit, and the links between them.
    places, grown, edited, sizes, pairs, replaced = [], [], [], [], nothing[:2], nothing
    for t in range(a.width + 1):
        known, at = np.unique(place[0] * b.sizes[t] + place[1], return_inverse=True)
        x, y = np.divmod(known, max(b.sizes[t], 1))
        places.append((at, place[2], place[3]))
        if t < a.width:
            owner, to_x, to_y, skip_x, skip_y = _same_letter(a, b, t, t, place[0], place[1])
            place = (to_x, to_y, place[2][owner] + skip_x, place[3][owner] + skip_y)
        begun = _extra_letter(b, t, x, y) if inserts else replaced
        replaced = _other_letter(a, t, x) if t < a.width and not inserts else nothing
        follow = _same_letter(a, b, t - 1, t - 1 + inserts, *pairs) if t else nothing
        high = max(b.sizes[t + inserts], 1)
        codes, index = np.unique(np.concatenate((follow[1], begun[1])) * high + np.concatenate((follow[2], begun[2])), return_inverse=True)
        pairs = np.divmod(codes, high)
        sizes.append(len(codes))
        for found, links, target in ((follow, grown, index[: len(follow[0])]), (begun, edited, index[len(follow[0]) :])):
            order = np.argsort(found[0], kind="stable")
            links.append((found[0][order], target[order], found[3][order], found[4][order]))

    # Backwards: which of them reach the end.
    live = [np.ones(sizes[-1], bool)]
    for t in range(a.width, 0, -1):
        source, target, _, _ = grown[t]
        reach = np.zeros(sizes[t - 1], bool)
        reach[source[live[-1][target]]] = True
        live.append(reach)
    live.reverse()

    # Forwards again along live links only, from every place where words part.
    items = nothing[:3]
    for t in range(a.width + 1):
        origin = t if inserts else t - 1
        begun = _spelled(places[origin], edited[t], live[t]) if origin >= 0 else items
        items = tuple(map(np.concatenate, zip(_spelled(items, grown[t], live[t]), begun)))
    _, rows_a, rows_b = items
    if inserts and len(rows_a):
        # A letter put beside its like can stand in two places.
        height = int(rows_b.max()) + 1
        both = np.unique(rows_a * height + rows_b)
        rows_a, rows_b = both // height, both % height
    return rows_a, rows_b
