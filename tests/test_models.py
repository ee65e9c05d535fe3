"""Tests for the ML models, using synthetic games with known effects and held-out sample data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from draftlens import schemas
from draftlens.models import archetypes, imputation, next_enemy, ratings, substitutes
from draftlens.models.win_model import EFFECTS_SCHEMA, WinModel
from draftlens.operators import matches, sessions
from draftlens.plans import learning
from tests.support import make_match_rows, rows, run_statement, get_sample_dir

COMPLETE_MATCHES_SCHEMA = (
    "match_id BIGINT, radiant_win BOOLEAN, radiant ARRAY<STRING>, dire ARRAY<STRING>"
)
HEROES_BY_ROLE = [[f"{role}{i}" for i in range(4)] for role in "abcde"]


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def log_loss(y_prob, y_true):
    return -np.mean(np.log(np.where(y_true, y_prob, 1 - y_prob)))


@pytest.fixture(scope="module")
def games():
    """Generate games with one hero per role on each team: a0 is strong, b0 and c0 have synergy, and d0 counters e0."""
    rng = random.Random(8)

    def compute_strength(team, opponents):
        return (
            ("a0" in team)
            + 2 * ("b0" in team and "c0" in team)
            + 2 * ("d0" in team and "e0" in opponents)
        )

    records = []
    for match_id in range(4_000):
        radiant, dire = map(
            list, zip(*(rng.sample(role, 2) for role in HEROES_BY_ROLE))
        )
        radiant_win = rng.random() < sigmoid(
            0.2 + compute_strength(radiant, dire) - compute_strength(dire, radiant)
        )
        records.append((match_id, bool(radiant_win), radiant, dire))
    return records


def test_hero_strengths_match_newton_method_solution(frame, games):
    games = [
        *games,
        (-1, True, ["a0", "b0", "c0", "d0", "once"], ["a1", "b1", "c1", "d1", "e1"]),
    ]
    heroes = sorted({hero for game in games for hero in game[2] + game[3]})
    design_matrix = np.array(
        [
            [(hero in radiant) - (hero in dire) for hero in heroes] + [1]
            for _, _, radiant, dire in games
        ]
    )
    labels = np.array([game[1] for game in games])
    l2_penalty = np.diag([1.0] * len(heroes) + [0])
    weights = np.zeros(len(heroes) + 1)
    for _ in range(20):
        p = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (p * (1 - p)) @ design_matrix + l2_penalty
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (p - labels) + l2_penalty @ weights
        )

    match_rows = [
        row
        for match_id, radiant_win, *teams in games
        for row in make_match_rows(match_id, *teams, radiant_win)
    ]
    match_rows += make_match_rows(-2, ["a0", "in a broken match"], [], True)
    fitted = rows(
        ratings.compute_hero_strengths(
            matches.get_complete_matches(frame(schemas.MATCH_HEROES, match_rows))
        )
    )
    names, game_counts, strengths, side_factors = zip(*fitted)
    assert list(names) == heroes and list(game_counts) == list(
        np.abs(design_matrix).sum(axis=0)[:-1]
    )
    np.testing.assert_allclose(
        [*strengths, *set(side_factors)], np.exp(weights), rtol=1e-3
    )


def test_win_model_recovers_known_effects_after_save_and_load(
    spark, frame, games, tmp_path
):
    WinModel.fit(frame(COMPLETE_MATCHES_SCHEMA, games[:3_000])).save(
        str(tmp_path / "model")
    )
    model = WinModel.load(spark, str(tmp_path / "model"))
    effects = model.effects.collect()
    strongest_by_kind = {
        row.kind: (row.hero, row.other)
        for row in sorted(effects, key=lambda row: row.log_odds)
    }
    assert strongest_by_kind == {
        "side": ("", ""),
        "hero": ("a0", "a0"),
        "ally": ("b0", "c0"),
        "enemy": ("d0", "e0"),
    }
    scored_pdf = model.score(frame(COMPLETE_MATCHES_SCHEMA, games[3_000:])).toPandas()
    assert log_loss(scored_pdf.p_radiant, scored_pdf.radiant_win) < 0.92 * np.log(2)


def test_pair_effects_are_robust_to_repeated_lineups(frame, games):
    _, _, radiant, dire = games[0]
    repeated_games = [(-1 - i, i % 10 < 3, radiant, dire) for i in range(300)]
    model = WinModel.fit(frame(COMPLETE_MATCHES_SCHEMA, games + repeated_games))
    main_effects_model = WinModel(model.effects.where("kind IN ('side', 'hero')"))
    match_df = frame(COMPLETE_MATCHES_SCHEMA, games[:1])
    assert abs(model.score(match_df).first().p_radiant - 0.3) < abs(
        main_effects_model.score(match_df).first().p_radiant - 0.3
    )


@pytest.mark.parametrize("training", [0, 3])
def test_probabilities_do_not_saturate_on_empty_or_single_class_training_data(
    frame, training
):
    radiant_wins = [
        (match_id, True, list("abcde"), list("fghij")) for match_id in range(training)
    ]
    test_df = frame(COMPLETE_MATCHES_SCHEMA, [(9, False, list("klmno"), list("pqrsa"))])
    assert (
        0
        < WinModel.fit(frame(COMPLETE_MATCHES_SCHEMA, radiant_wins))
        .score(test_df)
        .first()
        .p_radiant
        < 1
    )


def test_score_and_advise_sum_effect_log_odds(frame):
    hero_effects = {"a": 0.1, "b": 0.2, "c": 0.3, "d": 0.4, "x": 0.0, "y": 0.05}
    effects = [
        ("hero", hero, hero, log_odds) for hero, log_odds in hero_effects.items()
    ] + [
        ("side", "", "", 0.7),
        ("ally", "a", "b", 0.5),
        ("ally", "c", "d", 0.25),
        ("enemy", "a", "c", 0.125),
        ("ally", "a", "x", 0.3),
        ("enemy", "d", "x", -0.2),
        ("enemy", "a", "y", 9.0),
    ]
    model = WinModel(frame(EFFECTS_SCHEMA, effects))
    draft_log_odds = (0.1 + 0.2 + 0.5) - (0.3 + 0.4 + 0.25) + 0.125
    drafts = [
        (1, ["c", "d", "new"], ["b", "a", None, "a"]),
        (2, None, None),
        (3, [], list("abcdx")),
    ]
    expected = [
        (1, 1, "x", draft_log_odds, 0.5),
        (1, 2, "y", draft_log_odds, 0.05),
        (2, 1, "d", 0, 0.4),
        (2, 2, "c", 0, 0.3),
    ]
    assert rows(model.advise(frame(schemas.DRAFTS, drafts), top=2)) == [
        (
            *key,
            pytest.approx(sigmoid(baseline + gain)),
            pytest.approx(sigmoid(baseline + gain) - sigmoid(baseline)),
        )
        for *key, baseline, gain in expected
    ]
    allies, enemies = list("12abx"), list("345cd")
    scored_df = model.score(
        frame(
            COMPLETE_MATCHES_SCHEMA,
            [(1, True, allies, enemies), (2, True, enemies, allies)],
        )
    )
    ally_log_odds = draft_log_odds + 0.5
    probabilities = dict(rows(scored_df, "match_id", "p_radiant"))
    assert probabilities == pytest.approx(
        {1: sigmoid(0.7 + ally_log_odds), 2: sigmoid(0.7 - ally_log_odds)}
    )


def test_imputation_recovers_low_rank_matrix_without_holdout_leakage(frame):
    factors = np.random.default_rng(9).normal(size=(40, 2))
    ground_truth = np.outer(factors[:, 0], factors[:, 1]) - np.outer(
        factors[:, 1], factors[:, 0]
    )

    def predict(held_out_shift):
        pairs = [(a, b) for a in range(1, 40) for b in range(40) if (7 * a + b) % 11]
        matchup_rows = [
            (
                f"h{a:02d}",
                ground_truth[a, b] + held_out_shift * ((a + b) % 10 == 0),
                f"h{b:02d}",
            )
            for a, b in pairs
        ]
        return (
            imputation.impute_matchups(frame(schemas.MATCHUPS, matchup_rows))
            .orderBy("name", "other")
            .toPandas()
        )

    predictions_pdf = predict(0)
    expected = ground_truth[~np.eye(40, dtype=bool)]
    for unseen_mask in (
        predictions_pdf.held_out,
        predictions_pdf.adv.isna(),
        predictions_pdf.name == "h00",
    ):
        assert np.linalg.norm(
            (predictions_pdf.predicted_adv - expected)[unseen_mask]
        ) < 0.3 * np.linalg.norm(expected[unseen_mask])
    np.testing.assert_allclose(
        predict(50).predicted_adv, predictions_pdf.predicted_adv, atol=1e-4
    )


def test_next_enemy_predictions_use_round_history_until_catalog_is_exhausted(frame):
    session_tokens = ["ab", "ab", "ab", "cd", "cd", "cd", "cd", "a?bcdd"]
    events = [
        (session_id, seq, token)
        for session_id, tokens in enumerate(session_tokens * 20)
        for seq, token in enumerate(tokens)
    ]
    heroes_df = frame("hero STRING", [(hero,) for hero in "abcd"])
    lines_df = sessions.enemy_rounds(
        sessions.recognise_enemies(frame(schemas.PROMPT_EVENTS, events), heroes_df)
    )
    predictions_df = next_enemy.predict_next_enemies(
        lines_df, heroes_df, col("session_id") % 8 == 7, guesses=2
    )
    assert rows(predictions_df.where("session_id = 7"), "seq", "guesses", "hit") == [
        (2, ["b", "c"], True),
        (3, ["c", "d"], True),
        (4, ["d"], True),
        (5, [], False),
    ]


def test_substitutes_have_same_role(frame, games):
    # Add teams whose heroes share a numeric suffix (a play style). This co-occurrence must not be mistaken for a role.
    same_style_teams = [[role[i] for role in HEROES_BY_ROLE] for i in range(4)]
    games = (
        games
        + [(-1, True, *same_style_teams[:2]), (-2, True, *same_style_teams[2:])] * 1_000
    )
    actual = rows(
        substitutes.find_substitute_heroes(
            matches.explode_teams(frame(COMPLETE_MATCHES_SCHEMA, games)), top=3
        ),
        "hero",
        "substitute",
    )
    assert actual == sorted(
        (hero, other)
        for role in HEROES_BY_ROLE
        for hero in role
        for other in role
        if other != hero
    )


def test_finds_same_role_substitutes_for_large_hero_pool(frame):
    rng = random.Random(3)
    lineups = [
        [f"{role}{rng.randrange(220)}" for role in "abcde"] for _ in range(40_000)
    ]
    lineups.append([f"z{i}" for i in range(5)])
    teams_df = frame(
        "heroes ARRAY<STRING>, won BOOLEAN", [(lineup, True) for lineup in lineups]
    )
    actual = rows(substitutes.find_substitute_heroes(teams_df), "hero", "substitute")
    assert (
        Counter(hero for hero, _ in actual) == dict.fromkeys(set().union(*lineups), 5)
        and len(actual) == 5 * 1_105
    )
    assert np.mean([hero[0] == substitute[0] for hero, substitute in actual]) > 0.95


@pytest.mark.parametrize("lineups", [1, 2, 6, 7])
def test_archetype_count_is_capped_by_distinct_lineups(frame, lineups):
    teams_df = frame(
        "id INT, heroes ARRAY<STRING>",
        [(i, [*"abcd", f"x{i % lineups}"]) for i in range(30)],
    )
    assignments = {
        (tuple(team.heroes), team.archetype)
        for team in archetypes.assign_team_archetypes(teams_df).collect()
    }
    assert len(assignments) == lineups
    assert {archetype for _, archetype in assignments} == set(range(min(lineups, 6)))


def test_archetype_clusters_are_compact_and_converged_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    match_heroes_df = spark.read.parquet(f"{data_dir}/match_heroes.parquet")
    members_pdf = (
        learning.lineup_archetypes(spark, data_dir)
        .join(match_heroes_df, ["match_id", "radiant_team"])
        .toPandas()
    )
    features_pdf = (
        members_pdf.groupby(["match_id", "radiant_team", "archetype", "hero"])
        .size()
        .unstack(fill_value=0)
    )
    vectors = features_pdf.to_numpy(float)
    labels = features_pdf.index.get_level_values("archetype").to_numpy()
    distances = np.stack(
        [
            ((vectors - vectors[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(6)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95
    assert (
        distances[labels, np.arange(len(labels))].sum()
        <= 0.93 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_win_model_beats_base_rate_on_held_out_matches(spark):
    scored_pdf = learning.win_probability_model(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    train_pdf = scored_pdf[~scored_pdf.held_out]
    test_pdf = scored_pdf[scored_pdf.held_out]
    baseline_loss = log_loss(train_pdf.radiant_win.mean(), test_pdf.radiant_win)
    assert log_loss(test_pdf.p_radiant, test_pdf.radiant_win) < 0.98 * baseline_loss


def test_next_enemy_predictions_beat_popularity_baseline_on_held_out_sessions(spark):
    data_dir = get_sample_dir("sf0.1")
    predictions_pdf = (
        learning.next_enemy_prediction(spark, data_dir).where("held_out").toPandas()
    )
    lines_pdf = run_statement("enemy_lists", data_dir).to_pandas()
    lines_pdf["named"] = lines_pdf.enemies.str.len()
    train_pdf = lines_pdf[
        (lines_pdf.session_id % 5 != 0) & (lines_pdf.named > 0)
    ].drop_duplicates(["session_id", "round", "named"])
    popular_heroes = train_pdf.enemies.str[-1].value_counts().index[:10]
    baseline_hits = [
        enemies[-1] in [hero for hero in popular_heroes if hero not in enemies[:-1]][:5]
        for enemies in predictions_pdf.merge(
            lines_pdf, on=["session_id", "seq"]
        ).enemies
    ]
    assert predictions_pdf.hit.mean() >= 1.1 * np.mean(baseline_hits)
