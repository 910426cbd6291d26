"""Tests for scoring against hand-computed cases, and for search and clustering against brute force.

All names and typos are synthetic.
"""

import random

import pytest
from lakewarden.operators.matching.pairs import (
    score_all_pairs,
    count_pairs,
    count_pairs_by_block,
    find_candidate_name_pairs,
    expand_to_record_pairs,
)
from lakewarden.operators.matching.scoring import MatchPolicy

RECORDS_SCHEMA = "id long, block string, name string"
DEFAULT_POLICY = MatchPolicy()


def add_typos(rng: random.Random, name: str, num_edits: int, alphabet: str) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", *alphabet])
            + name[position + rng.randrange(2) :]
        )
    return name


def generate_name_variants(
    seed: int, lengths, alphabet: str = "ABCDEFGH "
) -> list[str]:
    """Generate a random name of each length, plus truncated, shifted and misspelled variants."""
    rng, names = random.Random(seed), set()
    for length in lengths:
        name = "".join(rng.choices(alphabet, k=length))
        step = max(1, length // 11)
        names |= {
            name,
            name[step:],
            name[:-step],
            name[2 * step :],
            "X" * step + name[:-step],
        }
        names |= {add_typos(rng, name, step * n, alphabet) for n in (1, 1, 2, 3)}
    return sorted(names)


@pytest.mark.parametrize(
    "settings", [{"review": 0.99}, {"review": 0.1}, {"name_weight": 0}]
)
def test_rejects_invalid_match_policy(settings):
    with pytest.raises(ValueError):
        MatchPolicy(**settings)


def get_pair_counts(records, name_pairs):
    block_counts = count_pairs_by_block(records, name_pairs)
    match_totals = (
        block_counts.groupBy().sum("auto_merge_pairs", "steward_review_pairs").first()
    )
    return count_pairs(records, *match_totals).first()
