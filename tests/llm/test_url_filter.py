import numpy as np
from pyspark.sql.functions import col

from courtbook.llm.url_filter import (
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpus import keeps_clashing_columns, with_conflicting_columns
from tests.support.frames import to_multiset, collect_dicts, make_df, collect_tuples

RULES_SCHEMA = "host string, path string, verdict string"
OUTCOMES_SCHEMA = "url string, bad boolean"


def make_urls_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def outcomes(spark, counts: dict[str, tuple[int, int]]):
    """Build labelled URLs from a mapping of synthetic hosts to (bad, good) page counts."""
    rows = [
        (f"http://{host}/", is_bad)
        for host, (n_bad, n_good) in counts.items()
        for is_bad in [True] * n_bad + [False] * n_good
    ]
    return make_df(spark, OUTCOMES_SCHEMA, rows)


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("com", "/", "allow"),
        ("Example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
        ("tied.test", None, "allow"),
        ("tied.test", "", "block"),
        ("a.invalid", "/", "allow"),
        ("invalid", "/xy", "block"),
        (None, "/", "block"),
        ("org", "/", None),
    ]
    long_host = "x." * 5000 + "example.com"
    expected = [
        (
            "https://A.EXAMPLE.com/en/1?x=/y#z",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?next=ftp://b/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("://É.org/a\nb#c", "É.org", "/a\nb", None, "allow"),
        ("http://tied.test", "tied.test", "", "tied.test", "block"),
        ("http://a.invalid/xyz", "a.invalid", "/xyz", "a.invalid/", "allow"),
        (f"http://{long_host}/en/", long_host, "/en/", "example.com/en/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected]), "host"
    )
    classified = classify_urls(
        pages, make_df(spark, RULES_SCHEMA, rules), outcomes(spark, {})
    )
    assert to_multiset(
        classified, "url", "host", "path", "rule", "verdict"
    ) == to_multiset(expected)
    assert all(map(keeps_clashing_columns, collect_dicts(classified)))


def test_unmatched_urls_fall_back_to_host_and_domain_reputation(spark):
    counts = {f"h{n}.site{n // 3}.co.uk": (1, 29) for n in range(30)}
    counts |= {f"h{n}.spam.co.uk": (28, 2) for n in range(5)}
    counts |= {"unlucky.site1.co.uk": (1, 0), "rogue.site2.co.uk": (180, 20)}
    expected = {
        "http://h0.site0.co.uk/": "allow",
        "http://unlucky.site1.co.uk/": "allow",
        "http://rogue.site2.co.uk/": "block",
        "http://user@new.spam.co.uk.:8080/": "block",
        "http://h0.spam.co.uk/vouched/1": "allow",
        "http://new.other.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    labelled = outcomes(spark, counts).union(
        make_df(spark, OUTCOMES_SCHEMA, [("http://192.0.2.1/", None)])
    )
    rules = make_df(spark, RULES_SCHEMA, [("spam.co.uk", "/vouched/", "allow")])
    classified = classify_urls(make_urls_df(spark, expected), rules, labelled)
    assert dict(collect_tuples(classified, "url", "verdict")) == expected


def test_shrinkage_estimates_approach_true_prior_accuracy(spark):
    rng = np.random.default_rng(1)
    prior_strength = 20
    n = 12
    domain_rates = np.repeat(rng.beta(2, 6, 15), 40)
    true_rates = rng.beta(
        prior_strength * domain_rates, prior_strength * (1 - domain_rates)
    )
    n_bad = rng.binomial(n, true_rates)
    hosts = [f"h{i}.d{i // 40}.test" for i in range(600)]
    labelled = outcomes(spark, {host: (k, n - k) for host, k in zip(hosts, n_bad)})
    rates = dict(
        collect_tuples(
            compute_host_reputation(labelled, make_urls_df(spark, [])),
            "host",
            "bad_rate",
        )
    )

    def mse(estimates) -> float:
        return np.mean((np.array(estimates) - true_rates) ** 2)

    oracle_rates = (n_bad + prior_strength * domain_rates) / (n + prior_strength)
    assert (
        mse([rates[host] for host in hosts])
        < 1.1 * mse(oracle_rates)
        < 0.6 * mse(n_bad / n)
    )


def test_lower_bound_approximates_beta_quantile(spark):
    typical_params = [(0.0, 5.0), (0.05, 3.0), (2.0, 30.0), (28.0, 2.0), (500.0, 900.0)]
    small_params = [(1.0, 1.0), (40.0, 0.1)]
    df = make_df(spark, "a double, b double", typical_params + small_params)
    rng = np.random.default_rng(0)
    for a, b, bound in collect_tuples(
        df.select("*", beta_lower_bound(col("a"), col("b"), 0.95))
    ):
        error = bound - np.quantile(rng.beta(a or 1e-9, b, 400_000), 0.05)
        assert abs(error) < 0.005 if (a, b) in typical_params else -0.05 < error < 0


def test_handles_empty_input(spark):
    assert (
        classify_urls(
            make_urls_df(spark, []),
            make_df(spark, RULES_SCHEMA, []),
            outcomes(spark, {}),
        ).count()
        == 0
    )
