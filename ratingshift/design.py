"""Experiment design definitions used to configure the operators.

A participant reads a story and rates its actor on every item (the *baseline* phase). They then learn something
that pushes one dimension up or down, and rate again (the *push* phase). This happens once per dimension, in
random order. Each dimension is identified by a letter, called the *scenario* in the tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

BASELINE = "baseline"
PUSH = "push"

# Ordinal labels for the first ten story positions. Later positions are formatted as 11th, 12th and so on.
ORDINALS = (
    "first",
    "second",
    "third",
    "fourth",
    "fifth",
    "sixth",
    "seventh",
    "eighth",
    "ninth",
    "tenth",
)


@dataclass(frozen=True)
class Subscale:
    """A group of items whose mean measures one dimension."""

    name: str
    letter: str
    items: tuple[int | str, ...]

    @property
    def score(self) -> str:
        """Column name of the baseline mean."""
        return f"{self.name}_score"

    @property
    def push_score(self) -> str:
        """Column name of the push-phase mean."""
        return f"push_{self.name}_score"


@dataclass(frozen=True)
class Block:
    """One presentation of the questionnaire, with one column per item. ``story`` is None for push blocks."""

    name: str
    phase: str
    letter: str
    story: int | None
    columns: tuple[str, ...]


@dataclass(frozen=True)
class LikertScale:
    """A summed attitude scale whose items are numbered from 1 and may be reverse-scored."""

    columns: tuple[str, ...]
    reversed_items: tuple[int, ...]
    lowest: int
    highest: int


@dataclass(frozen=True)
class Design:
    """An experiment's questionnaire and the column naming conventions of its export.

    Attributes:
        items: Questionnaire items, in the column order of a block.
        subscales: Subscales used to score the items.
        letters: Letters of the pushed dimensions, as they appear in the export.
        stories: Story numbers.
        baseline_block: Name template for baseline blocks, formatted with ``story`` and the lower-case ``letter``.
        push_block: Name template for push blocks, formatted with the lower-case ``letter``.
        rating_column: Name template for rating columns, formatted with ``block`` and ``item``.
        branches: Mapping from branch to the column holding the randomiser's order string. If several branches fill
            the same position, the first takes precedence.
        keep_unknown_flow_ids: Whether a flow ID that is missing from the codebook still occupies its position.
        renamed_letters: Mapping from export letters to analysis table letters, where they differ.
        rating_range: Minimum and maximum allowed rating.
    """

    items: tuple[int | str, ...]
    subscales: tuple[Subscale, ...]
    letters: tuple[str, ...]
    stories: tuple[int, ...]
    baseline_block: str
    push_block: str
    rating_column: str
    branches: Mapping[str, str]
    keep_unknown_flow_ids: bool
    renamed_letters: Mapping[str, str] = field(default_factory=dict)
    rating_range: tuple[int, int] = (0, 7)

    @property
    def blocks(self) -> list[Block]:
        """All baseline blocks in story order, followed by the push blocks."""
        baselines = [
            self._block(BASELINE, letter, story)
            for story in self.stories
            for letter in self.letters
        ]
        return baselines + [self._block(PUSH, letter, None) for letter in self.letters]

    @property
    def rating_columns(self) -> list[str]:
        """Rating column names across all blocks."""
        return [column for block in self.blocks for column in block.columns]

    @property
    def order_columns(self) -> tuple[str, ...]:
        """Order string column names across all branches."""
        return tuple(self.branches.values())

    @property
    def positions(self) -> tuple[str, ...]:
        """Ordinal labels for the story positions in this experiment."""
        return tuple(map(_format_ordinal, range(1, len(self.letters) + 1)))

    @property
    def dimension_labels(self) -> dict[str, str]:
        """Mapping from subscale letter to chart label."""
        return {
            subscale.letter: subscale.name.capitalize() for subscale in self.subscales
        }

    def attention_column(self, phase: str, story: int) -> str:
        """Return the attention check column name for a phase and story."""
        return f"{'base' if phase == BASELINE else 'push'}_attention_{story}"

    def attention_columns(self, phase: str) -> list[str]:
        """Return all attention check column names for a phase."""
        return [self.attention_column(phase, story) for story in self.stories]

    def _block(self, phase: str, letter: str, story: int | None) -> Block:
        template = self.baseline_block if phase == BASELINE else self.push_block
        name = template.format(story=story, letter=letter.lower())
        columns = tuple(
            self.rating_column.format(block=name, item=item) for item in self.items
        )
        return Block(name, phase, letter, story, columns)


def _format_ordinal(position: int) -> str:
    if position <= len(ORDINALS):
        return ORDINALS[position - 1]
    suffixes = {} if position % 100 in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}
    return f"{position}{suffixes.get(position % 10, 'th')}"
