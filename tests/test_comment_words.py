"""Campaigns of similar comments against a comparison of all pairs.  Comments and names are made up."""

import datetime as dt
import random
import re

import pytest

from vidlake.operators.comment_words import similar_word_sets, spam_campaigns, word_sets_to_compare

SCHEMA = "comment_id string, author string, video_id string, text string, published_at timestamp"


def _expected(rows, min_words=6):
    usable = []
    for comment_id, author, video, text, posted in rows:
        words = set(re.findall(r"[^\W_]+", (text or "").lower()))
        if text is not None and author and author.strip() and len(words) >= min_words:
            usable.append((comment_id, author.strip().lower(), video, words, posted))
    group = {r[0]: r[0] for r in usable}
    for a in usable:
        for b in usable:
            if 10 * len(a[3] & b[3]) >= 8 * len(a[3] | b[3]) and group[a[0]] != group[b[0]]:
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = []
    for name in set(group.values()):
        members = [r for r in usable if group[r[0]] == name]
        if len({m[1] for m in members}) >= 2:
            found.append((name, len(members), len({m[1] for m in members}), len({m[2] for m in members} - {None}), min(m[4] for m in members), max(m[4] for m in members)))
    return sorted(found)


def test_campaigns_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for seed in range(40):
        text = rng.sample(words, rng.randrange(5, 16)) + ["the"]  # one word that all comments have
        for copy in range(rng.randrange(1, 6)):
            changed = [w if rng.random() > 0.08 else rng.choice(words) for w in text]
            rng.shuffle(changed)
            posted = dt.datetime(2025, 3, 1) + dt.timedelta(hours=rng.randrange(300))
            rows.append((f"k{seed:02}-{copy}", rng.choice(["Ann", " ann", "Bob", "Cid", None, " "]), rng.choice(["v1", "v2", None]), ", ".join(changed).upper() + "!", posted))
    rows += [(f"same-{i}", f"bot{i}", "v", "Win a free phone now, click here!", dt.datetime(2025, 3, 2)) for i in range(300)]
    rows += [("x", "Ann", "v", None, None), ("y", "Bob", "v", "", None)]
    found = spam_campaigns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == _expected(rows) and len(found) > 5


def test_no_comments_no_campaigns(spark):
    assert spam_campaigns(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sets_with_a_few_common_words_are_not_compared(spark):
    sets = [(i, ["sale", "today", "shop", *(f"w{i}-{j}" for j in range(7))]) for i in range(200)]
    sets.append((200, [*sets[0][1][:-1], "other"]))
    pairs = word_sets_to_compare(spark.createDataFrame(sets, "set_id long, words array<string>")).collect()
    assert [tuple(p) for p in pairs] == [(0, 200)]


@pytest.mark.parametrize("percent", [50, 80])
def test_similar_sets_of_all_sizes_are_linked(spark, percent):
    rng = random.Random(percent)
    words = [f"w{i}" for i in range(400)]
    sets = []
    for size in (1, 2, 3, 4, 5, 6, 9, 10, 14, 17, 28, 34, 35, 42, 49, 50, 60) + ((109, 110, 135) if percent == 80 else ()):
        text = rng.sample(words, size)
        for changes in (0, size // 10, size // 9, size // 5, size // 4):
            sets.append(text[changes:])
            sets.append(text[changes:] + rng.sample(sorted(set(words) - set(text)), changes))
    found = similar_word_sets(spark.createDataFrame(list(enumerate(sets)), "set_id long, words array<string>"), percent).collect()
    pairs = [(a, b, set(sets[a]), set(sets[b])) for b in range(len(sets)) for a in range(b)]
    assert sorted(map(tuple, found)) == sorted((a, b) for a, b, x, y in pairs if 100 * len(x & y) >= percent * len(x | y))
