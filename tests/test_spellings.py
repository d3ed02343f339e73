"""Tests for fuzzy name matching, scored on a synthetic city with held-out ground truth."""

import random

from deedflow.queries import spellings
from tests.samples import make_declaration, write_tables

SYLLABLES = [
    "BA",
    "CRI",
    "DON",
    "FE",
    "GUL",
    "JA",
    "LIM",
    "MOR",
    "NU",
    "PRA",
    "ROS",
    "TEV",
    "ZI",
]
UNMATCHABLE_NAMES = ["TORRE 9", "?", "FUNDOS", "VILA SEM LUGAR"]


def generate_synthetic_city(
    rng: random.Random,
) -> tuple[list[dict], list[tuple], dict[str, str]]:
    """Return declarations, postal lookup rows and ground truth for names that need a trained matcher."""

    def add_typos(name: str, num_edits: int) -> str:
        letters = list(name)
        for position in rng.sample(range(len(name) - 8, len(name)), num_edits):
            letters[position] = rng.choice("KWY")
        return "".join(letters)

    base_names = sorted({"".join(rng.choices(SYLLABLES, k=5)) for _ in range(40)})
    rows, ground_truth = [], {}
    postal_rows = [
        (f"{len(base_names) + 1:06d}{street:02d}", None, None, "NO SALES")
        for street in range(6)
    ]
    for index, base_name in enumerate(base_names):
        canonical = f"{rng.choice(['JARDIM', 'RECANTO', 'MORRO'])} {base_name}"
        postal_rows += [
            (f"{index + 1:06d}{street:02d}", None, None, canonical)
            for street in range(6)
        ]
        variants = [
            base_name,
            f"{canonical[:3]} {base_name}",
            f"{canonical} GLEBA 2",
            add_typos(canonical, 3),
        ]
        ground_truth |= dict.fromkeys(variants, canonical)
        raw_names = (
            [canonical] * 40
            + [None] * 20
            + UNMATCHABLE_NAMES
            + [f"QUADRA {index}{index}{index}"]
        )
        for name in [
            *variants,
            add_typos(canonical, 1),
            add_typos(canonical, 1),
            add_typos(canonical, 1),
        ]:
            raw_names += [name] * rng.randint(1, 6)
        for name in raw_names:
            street = rng.randrange(6)
            postal_index = (
                index if rng.random() < 0.85 else rng.randrange(len(base_names) + 10)
            )
            postal_code = f"{postal_index + 1:06d}{street:02d}"
            rows.append(
                make_declaration(
                    bairro=name, cep=postal_code, nome_logradouro=f"R {index}/{street}"
                )
            )
    return rows, postal_rows, ground_truth


def test_fuzzy_matching_has_high_recall_and_precision(spark, tmp_path):
    rows, postal_rows, ground_truth = generate_synthetic_city(random.Random(11))
    data_dir = write_tables(tmp_path, raw_transactions=rows, postal_lookup=postal_rows)

    matches = spellings.match_distant_spellings(spark, data_dir).collect()

    predicted = {row.bairro_normalized: row.matched_name for row in matches}
    assert len(predicted) == len(matches)
    assert sum(
        predicted.get(name) == canonical for name, canonical in ground_truth.items()
    ) >= 0.9 * len(ground_truth)
    neighborhood_ids = {
        row["bairro"]: row["nome_logradouro"].split("/")[0] for row in rows
    }
    assert sum(
        neighborhood_ids[name] == neighborhood_ids[matched]
        for name, matched in predicted.items()
    ) >= 0.98 * len(predicted)
    assert not [
        name
        for name in predicted
        if name in UNMATCHABLE_NAMES or name.startswith("QUADRA")
    ]


def test_matches_link_different_alias_groups(spark, given_dir):
    aliases = spellings.neighborhood_alias_groups(spark, given_dir).collect()
    groups = {row.bairro_normalized: row.canonical_name for row in aliases}
    matches = spellings.match_distant_spellings(spark, given_dir).collect()
    assert ("TAVIMORA", "JARDIM TAVIMORA") in [row[:2] for row in matches]
    assert all(
        groups[row.bairro_normalized] != groups[row.matched_name] for row in matches
    )


def test_matching_handles_edge_cases_and_empty_input(spark, awkward_dir, empty_dir):
    matches = spellings.match_distant_spellings(spark, awkward_dir).collect()
    assert all(row.sale_count < row.matched_sale_count for row in matches)
    assert spellings.match_distant_spellings(spark, empty_dir).isEmpty()
