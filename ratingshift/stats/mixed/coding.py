"""Model specification and sum-to-zero contrast coding for the factor levels observed in a group."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

INTERCEPT = "intercept"

Levels = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class ModelSpec:
    """A model of ``response``: an intercept, main effects, two-way interactions and a random intercept per subject."""

    response: str
    factors: tuple[str, ...]
    interactions: tuple[tuple[str, str], ...] = ()
    subject: str = "participant_id"

    @property
    def effects(self) -> list[tuple[str, ...]]:
        """The factors in each fixed effect, starting with an empty tuple for the intercept."""
        return [(), *((factor,) for factor in self.factors), *self.interactions]


def level_grid(levels: Levels) -> list[dict[str, str]]:
    """Return the Cartesian product of the factor levels, with the last factor varying fastest."""
    return [
        dict(zip(levels, combination, strict=True))
        for combination in product(*levels.values())
    ]


class SumCoding:
    """Sum-to-zero coding. Each effect has a design column per level combination, omitting each factor's last level."""

    def __init__(self, spec: ModelSpec, levels: Levels) -> None:
        self.levels = levels
        self._terms = [
            term
            for effect in spec.effects
            for term in level_grid({factor: levels[factor][:-1] for factor in effect})
        ]
        self.term_names = [
            ":".join(map("=".join, term.items())) or INTERCEPT for term in self._terms
        ]
        self.effect_names = [":".join(term) or INTERCEPT for term in self._terms]

    def rows(self, combinations: Sequence[Mapping[str, str]]) -> np.ndarray:
        """Return one design matrix row per level combination. Omitted factors are averaged with equal weights."""
        codes = {}
        for factor, levels in self.levels.items():
            row_levels = np.array(
                [combination.get(factor) for combination in combinations], dtype=object
            )
            codes[factor] = {
                level: 1.0 * (row_levels == level) - (row_levels == levels[-1])
                for level in levels[:-1]
            }
        design = np.ones((len(combinations), len(self._terms)))
        for column_index, term in enumerate(self._terms):
            for factor, level in term.items():
                design[:, column_index] *= codes[factor][level]
        return design
