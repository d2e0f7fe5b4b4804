"""Shunting-yard parsing and restriction scoring of SPDX licence expressions."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

# Reuse restriction score, from 0 to 1, by licence identifier pattern. The first match applies.
RESTRICTION_SCORES = {
    r"cc0|unlicense|0bsd|public-domain": 0.1,
    r"cc-by-n[cd]|all-rights-reserved|proprietary|busl|sspl": 1.0,
    r"a?gpl|gfdl|cc-by-sa|eupl|odbl": 0.7,
    r"lgpl|mpl|epl|cddl": 0.5,
    r"mit|apache|bsd|isc|zlib|bsl|python|cc-by": 0.2,
}
UNKNOWN_RESTRICTION_SCORE = 0.8
# Subtracted from a copyleft licence's score when it has an exception, such as a linking exception.
EXCEPTION_DISCOUNT = 0.2
_COPYLEFT_SCORES = (0.5, 0.7)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_ATOM_PRECEDENCE = 4
_IDENTIFIER_PATTERN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?")
_TOKEN_PATTERN = re.compile(rf"{_IDENTIFIER_PATTERN.pattern}|\S")


@dataclass(frozen=True)
class LicenseTerms:
    """An evaluated expression. `binding` is the precedence of its outermost operator."""

    text: str
    licenses: frozenset[str]
    restriction: float
    binding: int = _ATOM_PRECEDENCE


def evaluate_identifier(identifier: str) -> LicenseTerms:
    """Score a single licence. Its label omits `.0` and `-only`, as in `gpl-2` or `gpl-2+`."""
    label = re.sub(
        r"\.0(?![\d.])", "", identifier.removesuffix("-only").replace("-or-later", "+")
    )
    scores = (
        score
        for pattern, score in RESTRICTION_SCORES.items()
        if re.match(rf"(?:{pattern})\b", label)
    )
    return LicenseTerms(
        label, frozenset([label]), next(scores, UNKNOWN_RESTRICTION_SCORE)
    )


def combine_terms(operator: str, operands: Sequence[LicenseTerms]) -> LicenseTerms:
    """Combine licence terms: `and` takes the highest restriction score and `or` the lowest."""
    if len(operands) == 1:
        return operands[0]
    precedence = _PRECEDENCE[operator]
    texts = [
        operand.text if operand.binding >= precedence else f"({operand.text})"
        for operand in operands
    ]
    text = f" {operator.upper()} ".join(texts)
    if operator != "with":
        score = (max if operator == "and" else min)(
            operand.restriction for operand in operands
        )
        return LicenseTerms(
            text,
            frozenset().union(*(operand.licenses for operand in operands)),
            score,
            precedence,
        )
    if [operand.binding for operand in operands] != [
        _ATOM_PRECEDENCE,
        _ATOM_PRECEDENCE,
    ]:
        raise ValueError("WITH joins one licence and one exception")
    discount = EXCEPTION_DISCOUNT * (operands[0].restriction in _COPYLEFT_SCORES)
    return LicenseTerms(
        text,
        operands[0].licenses,
        round(operands[0].restriction - discount, 6),
        precedence,
    )


def evaluate_expression(line: str) -> LicenseTerms:
    """Evaluate the expression at the start of `line`, raising ValueError if there is none."""
    # Combine all operands of a repeated operator at once, so long lists take linear time.
    stack: list[tuple[str, list[LicenseTerms]]] = []
    for token in _to_postfix(line.lower()):
        if token not in _PRECEDENCE:
            stack.append(("and", [evaluate_identifier(token)]))
            continue
        right = combine_terms(*stack.pop())
        if stack[-1][0] != token:
            stack.append((token, [combine_terms(*stack.pop())]))
        stack[-1][1].append(right)
    return combine_terms(*stack.pop())


def _to_postfix(line: str) -> Iterator[str]:
    """Convert to postfix with Dijkstra's shunting-yard, stopping at the first unexpected token."""
    operator_stack: list[str] = []
    depth, expects_operand = 0, True
    for token in (match[0] for match in _TOKEN_PATTERN.finditer(line)):
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif (
            expects_operand
            and _IDENTIFIER_PATTERN.match(token)
            and token not in _PRECEDENCE
        ):
            yield token
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            yield from iter(operator_stack.pop, "(")
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("the licence expression is incomplete")
    yield from reversed(operator_stack)
