"""Names of organizations against comparing all pairs, and planted spellings of many names."""

import itertools
import random
import re
import string

from uptake.plans import organizations as O

SCHEMA = "id string, docket_id string, organization string, number_of_comments_received long"


def edit_apart(a, b):
    """One letter or space inserted, deleted or replaced; digits untouched and numbers equal."""
    if re.findall(r"\d+", a) != re.findall(r"\d+", b) or min(len(a), len(b)) < 10 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    if len(a) == len(b):
        return a[k + 1 :] == b[k + 1 :] and not a[k].isdigit() and not b[k].isdigit()
    return a[k:] == b[k + 1 :]


def brute_force(comments):
    """Spelling to a set of spellings of the same organization."""
    names = sorted({name.strip() for _, _, name, _ in comments if name and re.search(r"[^\W_]", name) and name.strip() not in ("NA", "Anonymous")})
    words = {n: O.significant_words(n) for n in names}
    group = {w: frozenset([w]) for w in words.values()}
    for a, b in itertools.combinations(sorted(group), 2):
        if edit_apart(a, b) and group[a] is not group[b]:
            both = group[a] | group[b]
            group.update(dict.fromkeys(both, both))
    joined = {}
    for own in set(group.values()):
        (one, *more) = own
        if not more and re.fullmatch(r"[^\W\d_]{3,}", one):
            fits = {g for w, g in group.items() if "".join(x[0] for x in w.split()) == one}
            if len(fits) == 1:
                joined[own] = fits.pop()
    of = {n: joined.get(group[w], group[w]) for n, w in words.items()}
    return {n: {m for m in names if of[m] == of[n]} for n in names}


def resolve(spark, comments):
    named = O.named_comments(spark.createDataFrame(comments, SCHEMA)).checkpoint()
    names = O.organization_names(named).checkpoint()
    return O.resolved_organizations(named, names).collect(), {r["name"]: r["organization"] for r in names.collect()}


def test_names_equal_comparing_all_pairs(spark):
    # Made-up organizations and ways to write them.
    names = [
        "Sierra Club", "SIERRA CLUB", " Sierra Club, Inc.", "The Sierra Club", "Siera Club", "Sierra Clubs", "sierraclub",
        "Natural Resources Defense Council", "NRDC", "N.R.D.C.", "Nrdc", "Natural Resource Defense Council", "Natural Resources Defence Council",
        "Air Quality Board", "Aged Queens Band", "AQB", "Électricité de France", "Electricite de France", "Union Local 12", "Union Local 13",
        "Union Local 1 2", "Union Locale 12", "The Company", "Company", "---", "Anonymous", "NA", None, "ABC", "Local 350 Workers", "L3W",
    ]
    pick = random.Random(3)
    comments = [(f"c{i}", f"d{pick.randrange(5)}", pick.choice(names), pick.choice([None, 1, 40])) for i in range(400)]
    comments += [(f"e{i}", None, name, 1) for i, name in enumerate(names)]
    rows, of = resolve(spark, comments)
    expected = brute_force(comments)
    assert {n: {m for m in of if of[m] == of[n]} for n in of} == expected
    for row in rows:
        mine = [c for c in comments if c[2] and c[2].strip() in expected[row["organization"]]]
        counts = {n: sum(c[2].strip() == n for c in mine) for n in expected[row["organization"]]}
        assert row["organization"] == min(counts, key=lambda n: (-counts[n], n))
        assert row["spellings"] == len(counts) and row["unique_comments"] == len(mine)
        assert row["dockets"] == len({c[1] for c in mine} - {None})
        assert row["total_comments"] == sum(c[3] or 0 for c in mine)


def test_planted_variants_fall_into_their_groups(spark):
    """Fifty made-up names, each misspelled, abbreviated and dressed up; none of them merge."""
    pick = random.Random(11)
    words = ["".join(pick.choices(string.ascii_lowercase, k=8)) for _ in range(150)]
    names = [" ".join(words[3 * k : 3 * k + 3]).title() for k in range(50)]
    letters = ["".join(w[0] for w in n.split()) for n in names]
    comments, owner = [], {}
    for name, short in zip(names, letters, strict=True):
        at = pick.randrange(1, len(name) - 1)
        variants = [name, name.upper(), f"The {name}, Inc.", name[:at] + name[at + 1 :], name[:at] + "x" + name[at:]]
        variants += [short] if letters.count(short) == 1 else []
        for variant in variants:
            owner[variant] = name
            comments += [(f"{variant}{i}", "d", variant, 1) for i in range(9 if variant == name else 1)]
    rows, of = resolve(spark, comments)
    assert len(rows) == 50 and of == owner


def test_no_names_give_no_rows(spark):
    assert resolve(spark, [("c", "d", None, 1)])[0] == []
