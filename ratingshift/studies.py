"""Constants for the two trust experiments: questionnaires, export layouts and coding rules."""

from ratingshift.design import Design, LikertScale, Subscale

DIRECTIONS = ("DOWN", "UP")

# Stories 1, 3 and 5 form one social class and stories 2 and 4 the other.
SOCIAL_CLASSES = (1, 2)
EXP1_SOCIAL_CLASS_OF_STORY = {3: 1, 4: 2}
EXP2_SOCIAL_CLASS_OF_STORY = {3: 1, 4: 2, 5: 1}

# In experiment 1, participants rate a dog on 16 numbered items. Its export codes the sincere dimension as B.
EXP1 = Design(
    items=tuple(range(1, 17)),
    subscales=(
        Subscale("reliable", "R", (1, 5, 9, 13)),
        Subscale("capable", "C", (3, 7, 11, 15)),
        Subscale("ethical", "E", (4, 8, 12, 16)),
        Subscale("sincere", "S", (2, 6, 10, 14)),
    ),
    letters=("B", "R", "E", "C"),
    stories=(1, 2, 3, 4),
    baseline_block="s{story}{letter}",
    push_block="push_{letter}",
    rating_column="{block}_rate_{item}",
    branches={"down": "fl_426_do", "up": "fl_419_do"},
    keep_unknown_flow_ids=True,
    renamed_letters={"B": "S"},
)

# The pet attitude scale of experiment 1 and its negatively worded items.
PET_ATTITUDE = LikertScale(
    columns=tuple(f"pas_rate_{item}" for item in range(1, 18)),
    reversed_items=(4, 6, 9, 12, 14, 16),
    lowest=1,
    highest=7,
)

# Start dates are in month-first format. The original sample was collected in March and the later one in February.
ORIGINAL_SAMPLE_BY_FIRST_CHARACTER = {"3": "YES", "2": "NO"}

# Maps experiment 1's score columns to their names in the external robot study.
ROBOT_STUDY_COLUMNS = {
    "reliable_score": "mdmt_rel",
    "ethical_score": "mdmt_eth",
    "capable_score": "mdmt_comp",
    "sincere_score": "mdmt_sinc",
}

# In experiment 2, participants rate a dog, a robot or a person on 15 adjectives.
_EXP2_SUBSCALES = (
    Subscale("reliable", "R", ("reliable", "dependable", "consistent")),
    Subscale("competent", "C", ("competent", "capable", "skilled")),
    Subscale("ethical", "E", ("ethical", "principled", "moral")),
    Subscale("transparent", "T", ("transparent", "genuine", "authentic")),
    Subscale("benevolent", "B", ("benevolent", "kind", "considerate")),
)
EXP2 = Design(
    items=tuple(item for subscale in _EXP2_SUBSCALES for item in subscale.items),
    subscales=_EXP2_SUBSCALES,
    letters=("B", "R", "E", "T", "C"),
    stories=(1, 2, 3, 4, 5),
    baseline_block="base_{story}{letter}",
    push_block="push_rate_{letter}",
    rating_column="{block}_{item}",
    branches={"down": "fl_745_do", "up": "fl_419_do"},
    keep_unknown_flow_ids=False,
)

# Experiment 2's agents, in chart display order.
AGENTS = ("robot", "dog", "person")

# This combination of story and letter contained an error in experiment 2's first wave.
FAULTY_LETTER = "T"
FAULTY_STORY = 1

# The subscales in each total, in summation order. The analysis of experiment 2 excludes the transparent
# subscale from the baseline total but includes it in the final total.
EXP1_TOTAL_SUBSCALES = ("reliable", "ethical", "capable", "sincere")
EXP2_FINAL_TOTAL_SUBSCALES = (
    "reliable",
    "ethical",
    "competent",
    "benevolent",
    "transparent",
)
EXP2_BASELINE_TOTAL_SUBSCALES = ("reliable", "ethical", "competent", "benevolent")
