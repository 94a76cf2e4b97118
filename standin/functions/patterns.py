"""Random strings that match a regular expression, as one native Column.

The pattern is read with Python's own regular-expression parser and turned
into a tree of Spark expressions: literals, a keyed character pick for each
class, a CASE for alternation, and ``transform`` over a sequence for each
repeat, with the repeat index folded into the draw key. A backreference
repeats the text that its group matched last, also where the group stands in a
repeat or in one of several alternatives. No Python runs per row.

Supported: literals, ``.`` (no newline), classes, ranges, negation, ``\\d \\s
\\w`` and their opposites, alternation, groups, backreferences, greedy and
lazy repeats (unbounded ones at most 100 times). Repeats count repetitions,
so ``(ab){2}`` gives ``abab``. Anchors and negative lookarounds emit nothing;
positive lookarounds emit their text. Anything else raises.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from standin.functions.draws import Literal, uniform, uniform_index, uniform_sql

try:  # Python 3.11+ keeps the parser here; older versions expose sre_parse.
    from re import _constants as _C
    from re import _parser as _parser
except ImportError:  # pragma: no cover
    import sre_constants as _C
    import sre_parse as _parser

UNBOUNDED_REPEAT_LIMIT = 100
UNROLL_LIMIT = 32
#: Draws for a pattern that some draws can't match.
ATTEMPTS = 256
UNIVERSE = string.printable
WHITESPACE = " \t\n\r\x0b\x0c"
WORD = string.ascii_letters + string.digits + "_"

_CATEGORIES = {
    _C.CATEGORY_DIGIT: string.digits,
    _C.CATEGORY_NOT_DIGIT: "".join(c for c in UNIVERSE if c not in string.digits),
    _C.CATEGORY_SPACE: WHITESPACE,
    _C.CATEGORY_NOT_SPACE: "".join(c for c in UNIVERSE if c not in WHITESPACE),
    _C.CATEGORY_WORD: WORD,
    _C.CATEGORY_NOT_WORD: "".join(c for c in UNIVERSE if c not in WORD),
}


class UnsupportedPattern(ValueError):
    """The pattern uses syntax that cannot be generated."""


class _Match(NamedTuple):
    """What a group has matched so far in the text being built."""

    text: Column | None
    #: Whether it has matched whatever was drawn.
    sure: bool
    #: Whether it may have matched in an earlier turn of a repeat, out of reach here.
    earlier: bool


_UNMATCHED = _Match(None, False, False)


def _nothing() -> Column:
    return F.lit(None).cast("string")


class _Builder:
    def __init__(self, seed: int, stream: str, keys: list, wanted: frozenset[int] = frozenset()):
        self.seed = seed
        self.stream = stream
        self.keys = keys
        self.next_node = 0
        self.wanted = wanted
        self.groups: dict[int, _Match] = {}
        self.can_fail = False

    def node_id(self) -> int:
        self.next_node += 1
        return self.next_node

    def u(self, node: int, loop: list) -> Column:
        return uniform(self.seed, self.stream, self.keys + [Literal(node)] + loop)

    def pick(self, chars: str, loop: list) -> Column:
        if not chars:
            raise UnsupportedPattern("a character class matches nothing")
        if len(chars) == 1:
            return F.lit(chars)
        node = self.node_id()
        parts = self.keys + [Literal(node)] + loop
        if all(isinstance(k, (str, Literal)) for k in parts) and all(" " <= c <= "~" for c in chars):
            # One SQL expression per pick: far fewer calls into the JVM to build.
            text = chars.replace("\\", "\\\\").replace("'", "\\'")
            u = uniform_sql(self.seed, self.stream, parts)
            n = len(chars)
            return F.expr(f"substring('{text}', CAST(least(floor({u} * {n}), {n - 1}) AS INT) + 1, 1)")
        idx = uniform_index(self.u(node, loop), len(chars)) + F.lit(1)
        return F.substring(F.lit(chars), idx.cast("int"), 1)

    def sequence(self, items, loop: list[Column]) -> Column:
        parts: list[Column] = []
        pending = ""
        for op, av in items:
            if op == _C.LITERAL:
                pending += chr(av)
                continue
            if pending:
                parts.append(F.lit(pending))
                pending = ""
            parts.append(self.item(op, av, loop))
        if pending:
            parts.append(F.lit(pending))
        if not parts:
            return F.lit("")
        return parts[0] if len(parts) == 1 else F.concat(*parts)

    def charset(self, items) -> str:
        chars: list[str] = []
        negate = False
        for op, av in items:
            if op == _C.NEGATE:
                negate = True
            elif op == _C.LITERAL:
                chars.append(chr(av))
            elif op == _C.RANGE:
                chars.extend(chr(i) for i in range(av[0], av[1] + 1))
            elif op == _C.CATEGORY:
                if av not in _CATEGORIES:
                    raise UnsupportedPattern(f"class {av}")
                chars.extend(_CATEGORIES[av])
            else:
                raise UnsupportedPattern(f"class item {op}")
        if negate:
            excluded = set(chars)
            return "".join(c for c in UNIVERSE if c not in excluded)
        return "".join(dict.fromkeys(chars))

    def item(self, op, av, loop: list[Column]) -> Column:
        if op == _C.ANY:
            return self.pick(UNIVERSE.replace("\n", ""), loop)
        if op == _C.NOT_LITERAL:
            return self.pick(UNIVERSE.replace(chr(av), ""), loop)
        if op == _C.IN:
            return self.pick(self.charset(av), loop)
        if op == _C.AT:
            return F.lit("")
        if op == _C.BRANCH:
            alternatives = av[1]
            node = self.node_id()
            idx = uniform_index(self.u(node, loop), len(alternatives))
            expr, before, after = None, self.groups, []
            for i, alt in enumerate(alternatives):
                self.groups = dict(before)
                branch = self.sequence(alt, loop)
                after.append(self.groups)
                if i == len(alternatives) - 1:
                    expr = branch if expr is None else expr.otherwise(branch)
                else:
                    expr = (F.when if expr is None else expr.when)(idx == F.lit(i), branch)
            self.groups = before | {g: _chosen(idx, [own.get(g, _UNMATCHED) for own in after]) for g in _changed(before, *after)}
            return expr
        if op == _C.SUBPATTERN:
            group, _add, _del, body = av
            if _add or _del:
                raise UnsupportedPattern("inline flags")
            expr = self.sequence(body, loop)
            if group in self.wanted:
                self.groups[group] = _Match(expr, True, False)
            return expr
        if op == getattr(_C, "ATOMIC_GROUP", object()):
            return self.sequence(av, loop)
        if op == _C.GROUPREF:
            match = self.groups.get(av, _UNMATCHED)
            if match.sure:
                return match.text
            if match.earlier:
                raise UnsupportedPattern("backreference to an earlier turn of a long or inner repeat")
            self.can_fail = True
            return match.text if match.text is not None else _nothing()
        if op == _C.ASSERT:
            direction, body = av
            return self.sequence(body, loop)
        if op == _C.ASSERT_NOT:
            return F.lit("")
        if op in (_C.MAX_REPEAT, _C.MIN_REPEAT, getattr(_C, "POSSESSIVE_REPEAT", _C.MAX_REPEAT)):
            lo, hi, body = av
            if hi == _C.MAXREPEAT:
                hi = max(lo, UNBOUNDED_REPEAT_LIMIT)
            if hi == 0:
                return F.lit("")
            node = self.node_id()
            if lo == hi:
                count = F.lit(lo)
            else:
                count = F.lit(lo) + uniform_index(self.u(node, loop), hi - lo + 1)
            if hi <= UNROLL_LIMIT and not loop:
                # Short repeats are spelled out, which keeps the expression in generated code.
                parts = []
                for i in range(hi):
                    before = dict(self.groups)
                    piece = self.sequence(body, [Literal(node), Literal(i)])
                    parts.append(piece if i < lo else F.when(F.lit(i) < count, piece).otherwise(F.lit("")))
                    if i >= lo:
                        skipped = (F.lit(i) >= count).cast("int")
                        self.groups |= {g: _chosen(skipped, [self.groups[g], before.get(g, _UNMATCHED)]) for g in _changed(before, self.groups)}
                return parts[0] if len(parts) == 1 else F.concat(*parts)
            idx = F.slice(F.sequence(F.lit(0), F.lit(hi)), 1, count.cast("int"))
            return self.long_repeat(idx, body, lo, loop + [F.lit(node)])
        raise UnsupportedPattern(f"regular-expression element {op}")


    def long_repeat(self, turns: Column, body, least: int, loop: list[Column]) -> Column:
        """The body once for each of ``turns``; groups keep what they matched in the last turn that they took part in."""
        before, could_fail = self.groups, self.can_fail
        inner = sorted(_groups(body, _C.SUBPATTERN) & self.wanted)
        after: dict[int, _Match] = {}
        self.can_fail = False

        def turn(i: Column) -> Column:
            self.groups = before | {g: _Match(None, False, True) for g in inner}
            text = self.sequence(body, loop + [i])
            after.update({g: self.groups[g] for g in inner})
            if not inner:
                return text
            return F.struct(text.alias("text"), *[(m.text if m.text is not None else _nothing()).alias(f"g{g}") for g, m in after.items()])

        made = F.transform(turns, turn)
        texts = made.getField("text") if inner else made
        out = F.array_join(texts, "")
        if self.can_fail:
            out = F.when(~F.exists(texts, lambda t: t.isNull()), out)
        self.groups, self.can_fail = dict(before), self.can_fail or could_fail
        for g, match in after.items():
            found = F.array_compact(made.getField(f"g{g}"))
            last, old = F.get(found, F.size(found) - 1), before.get(g, _UNMATCHED)
            text = last if old.text is None else F.coalesce(last, old.text)
            self.groups[g] = _Match(text, (match.sure and least > 0) or old.sure, old.earlier)
        return out


def _changed(before: dict[int, _Match], *after: dict[int, _Match]) -> set[int]:
    """Groups that matched anew since ``before``."""
    return {g for own in after for g, match in own.items() if match is not before.get(g)}


def _chosen(index: Column, matches: Sequence[_Match]) -> _Match:
    """What a group has matched after the way numbered ``index`` was taken."""
    text = None
    for i, match in enumerate(matches):
        own = match.text if match.text is not None else _nothing()
        text = (F.when if text is None else text.when)(index == F.lit(i), own)
    return _Match(text, all(m.sure for m in matches), any(m.earlier for m in matches))


def _groups(items, kind) -> set[int]:
    """Numbers of the groups that are matched (SUBPATTERN) or referred to (GROUPREF) anywhere in ``items``."""
    found = set()
    for op, av in items:
        if op == _C.GROUPREF and kind == op:
            found.add(av)
        elif op == _C.SUBPATTERN:
            found |= _groups(av[3], kind) | ({av[0]} if kind == op and av[0] is not None else set())
        elif op == _C.BRANCH:
            found = found.union(*(_groups(alt, kind) for alt in av[1]))
        elif op == _C.ASSERT:
            found |= _groups(av[1], kind)
        elif op == getattr(_C, "ATOMIC_GROUP", object()):
            found |= _groups(av, kind)
        elif op in (_C.MAX_REPEAT, _C.MIN_REPEAT, getattr(_C, "POSSESSIVE_REPEAT", _C.MAX_REPEAT)):
            found |= _groups(av[2], kind)
    return found


def _parse(pattern: str):
    try:
        parsed = _parser.parse(pattern)
    except re.error as exc:
        raise UnsupportedPattern(str(exc)) from exc
    if parsed.state.flags & ~re.UNICODE:
        raise UnsupportedPattern("global flags")
    return list(parsed)


def fixed_classes(pattern: str) -> list[str]:
    """For each place of the texts that match ``pattern``, the characters allowed there.

    Takes literals, classes, groups and repeats of a fixed number; anything else raises.
    """

    def places(items) -> list[str]:
        out: list[str] = []
        for op, av in items:
            if op == _C.LITERAL:
                out.append(chr(av))
            elif op == _C.IN:
                out.append(_Builder(0, "", []).charset(av))
            elif op == _C.SUBPATTERN and not (av[1] or av[2]):
                out += places(av[3])
            elif op in (_C.MAX_REPEAT, _C.MIN_REPEAT) and av[0] == av[1]:
                out += places(av[2]) * av[0]
            else:
                raise UnsupportedPattern(f"{op} in a pattern of fixed places")
        return out

    return places(_parse(pattern))


def fill_pattern(pattern: str, keys: Sequence[Column | str], seed: int, stream: str) -> Column:
    """A random string that fully matches ``pattern``, drawn per row key.

    A backreference to a group that took no part, as in ``(a)?\\1``, matches nothing; such a draw is
    repeated, and gives NULL if none of ``ATTEMPTS`` draws matches.
    """
    parsed = _parse(pattern)
    wanted = frozenset(_groups(parsed, _C.GROUPREF))
    builder = _Builder(seed, stream, list(keys), wanted)
    text = builder.sequence(parsed, [])
    if not builder.can_fail:
        return text

    def again(done: Column, attempt: Column) -> Column:
        return F.coalesce(done, _Builder(seed, stream, [*keys, attempt], wanted).sequence(parsed, []))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ATTEMPTS - 1)), _nothing(), again)
