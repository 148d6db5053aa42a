"""Extract the literals that a regular expression requires, so an index can prefilter candidate texts.

Unsupported syntax adds no constraints, so the prefilter may be unselective but never produces false negatives.
"""

import re
from collections.abc import Iterator

# Each alternative is a list of lowercase literals. Every match contains all literals of at least one alternative.
Alternatives = list[list[str]]

# Consecutive alternations expand to a Cartesian product. Skip any that would grow it beyond this limit.
_MAX_COMBINED_ALTERNATIVES = 32
_TOKEN_PATTERN = re.compile(
    r"""(?:
        (?P<plain> [A-Za-z0-9 @&',/_:#-] | \\[!-/:-@\[-`{-~] )
      | (?P<group> \( (?: (?!\?) | \? (?: > | <[A-Za-z][A-Za-z0-9]*> | [dimsuU-]*: ) ) )
      | (?P<look> \(\? <? [=!] )
      | (?P<close> \) )
      | (?P<bar> \| )
      | (?P<other>
            \\ (?: [AbBdDfhHnrRsStvVwWzZ] | [pP]\{[\w=]+\} | x[0-9A-Fa-f]{2} | u[0-9A-Fa-f]{4} )
          | \[ \^?+ (?: [^][\\] | \\[^Qc] )+ \]
          | \(\? [dimsuU-]+ \)
          | [^\\[({?*+]
        )
    )
    (?P<repeat> (?: (?P<optional> [?*] | \{0+(?:,[0-9]*)?\} ) | \+ | \{[0-9]+(?:,[0-9]*)?\} ) [?+]? )?""",
    re.VERBOSE,
)


def _combine_alternatives(left: Alternatives, right: Alternatives) -> Alternatives:
    if not all(right) or (
        min(len(left), len(right)) > 1
        and len(left) * len(right) > _MAX_COMBINED_ALTERNATIVES
    ):
        return left
    return [
        [*left_literals, *right_literals]
        for left_literals in left
        for right_literals in right
    ]


def _parse_group_alternatives(tokens: Iterator[re.Match]) -> Alternatives:
    """Consume tokens up to the end of the group or pattern. Literals in ``text`` are newline-delimited."""
    branches, nested, text = [], [[]], ""
    for token in tokens:
        if token["close"]:
            if token["optional"]:
                return [[]]
            break
        if token["bar"]:
            branches.append((text, nested))
            nested, text = [[]], ""
        elif token["plain"] and not token["optional"]:
            text += token["plain"][-1].lower() + ("\n" if token["repeat"] else "")
        else:
            text += "\n"
            inner = (
                _parse_group_alternatives(tokens)
                if token["group"] or token["look"]
                else [[]]
            )
            nested = nested if token["look"] else _combine_alternatives(nested, inner)
    return [
        [*filter(None, branch_text.split("\n")), *alt]
        for branch_text, alts in [*branches, (text, nested)]
        for alt in alts
    ]


def extract_required_literals(pattern: str) -> Alternatives:
    """Extract required literals from a Java regex: 'Acme (Vet|Labs?)' gives [['acme ', 'vet'], ['acme ', 'lab']].

    Return a single empty alternative if the pattern can match without any literal.
    """
    tokens = list(_TOKEN_PATTERN.finditer(pattern))
    if sum(len(token[0]) for token in tokens) < len(pattern):
        return [[]]
    alternatives = _parse_group_alternatives(iter(tokens))
    return alternatives if all(alternatives) else [[]]
