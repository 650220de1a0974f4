"""Test boilerplate removal against a Python reference, and the HTML and URL parsing expressions."""

import random
from collections import Counter

import pytest

from tests.comparing import assert_rows
from tests.llm.texts import generate_text, add_conflicting_columns, words
from topicsieve.llm.line_dedup import remove_boilerplate
from topicsieve.llm.pages import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from topicsieve.operators.lookup import BUDGET_SETTING
from topicsieve.sources.tables import create_local_dataframe


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id BIGINT, host STRING, text STRING"
    ).repartition(3)


def reference_remove_boilerplate(
    rows: list[tuple], max_ratio: float, spare_pages: int
) -> list[tuple]:
    pages_per_host = Counter(host for _, host, _ in rows)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in rows
        for line in set(map(str.strip, (text or "").split("\n")))
    )

    def should_keep(host: str | None, line: str) -> bool:
        n_pages = pages_per_line[host, line.strip()]
        return (
            host is None
            or not line.strip()
            or (n_pages - spare_pages) / pages_per_host[host] <= max_ratio
        )

    return [
        (
            page_id,
            host,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(host, line)),
        )
        for page_id, host, text in rows
    ]


@pytest.mark.parametrize("budget", ["0", "1000000"])
def test_boilerplate_removal_matches_python_reference(
    spark, configure, assert_native, budget
):
    configure(BUDGET_SETTING, budget)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    hosts = ["big"] * 30 + ["mid"] * 8 + [None] * 5 + [f"small{n}" for n in range(20)]

    def generate_line() -> str:
        template = rng.choice(["", " ", "{}", "{}", "{}", "\t{} \r"])
        return template.format(int(rng.paretovariate(0.4)))

    rows = [
        (i, rng.choice(hosts), "\n".join(generate_line() for _ in range(i % 12)))
        for i in range(400)
    ]
    rows += [(None, "big", None), rows[11], rows[11]]
    cleaned_df = remove_boilerplate(
        make_pages_df(spark, rows), max_ratio=0.1, spare_pages=3
    )
    assert_rows(cleaned_df, reference_remove_boilerplate(rows, 0.1, 3))
    assert_native(cleaned_df)


def test_keeps_line_at_max_ratio_and_removes_it_above(spark):
    rows = [(i, "even", "menu" if i < 7 else f"{i}") for i in range(100)]
    rows += [(i, "over", "menu" if i < 7 else f"{i}") for i in range(99)]
    first_pages_df = remove_boilerplate(make_pages_df(spark, rows)).where("page_id = 0")
    assert_rows(first_pages_df, [(0, "even", "menu"), (0, "over", "")])


def test_page_count_threshold_scales_linearly_with_site_size(spark):
    sites = [
        (size, n)
        for size in (1, 2, 3, 4, 19, 20, 39, 40)
        for n in range(1, min(size, 5) + 1)
    ]
    rows = [
        (i, f"{n}/{size}", "menu" if i < n else "")
        for size, n in sites
        for i in range(size)
    ]
    emptied_df = remove_boilerplate(make_pages_df(spark, rows)).where(
        "page_id = 0 AND text = ''"
    )
    expected = "3/3 3/4 4/4 3/19 4/19 5/19 4/20 5/20 4/39 5/39 5/40".split()
    assert sorted(row.host for row in emptied_df.collect()) == sorted(expected)


def test_counting_duplicates_once_keeps_articles_and_removes_boilerplate(
    spark, assert_native
):
    def generate_near_duplicate(seed: int) -> str:
        tokens = words(300, 3)
        for pos in random.Random(seed).sample(range(300), 3):
            tokens[pos] = f"edit{seed}"
        return "\n".join(
            " ".join(tokens[start : start + 30]) for start in range(0, 300, 30)
        )

    texts = [generate_text(40, seed) for seed in range(100, 200)] + [
        f"{generate_text(90, 1)}\n{generate_text(9)}"
    ] * 50
    texts += [f"{generate_text(300, 2)}\nposted by user{i}" for i in range(6)]
    texts += [*map(generate_near_duplicate, range(400)), generate_text(100_000)]
    rows = [
        (page_id, "site", f"Our menu\n{text}") for page_id, text in enumerate(texts)
    ]
    edge_case_rows = [
        (None, "site", None),
        (-1, "site", ""),
        (-2, None, "Our menu"),
    ] * 9
    pages_df = add_conflicting_columns(
        make_pages_df(spark, rows + edge_case_rows), "weight hashes words page_no"
    )
    cleaned_df = remove_boilerplate(pages_df, max_ratio=0.001, count_copies_once=True)
    expected = [(page_id, "site", text) for page_id, text in enumerate(texts)]
    assert_rows(cleaned_df.select("page_id", "host", "text"), expected + edge_case_rows)
    assert_native(cleaned_df)


def test_handles_long_pages_and_conflicting_column_names(spark):
    template = "\n".join(map(str, range(30_000)))
    pages_df = make_pages_df(
        spark, [(i, "h", f"{template}\nown {i}") for i in range(5)]
    )
    pages_df = add_conflicting_columns(pages_df, "page site lines steps line")
    cleaned_df = remove_boilerplate(pages_df)
    assert cleaned_df.dtypes == pages_df.dtypes
    assert_rows(cleaned_df, [(i, "h", f"own {i}", *["clash"] * 6) for i in range(5)])
    assert remove_boilerplate(make_pages_df(spark, [])).count() == 0


def test_extracts_visible_text(spark):
    cases = {
        '<html lang="x"><script>a="</p>"</script><p>A <b>b</b>\r\n<br>c<!-- <p>d -->': "A b\nc",
        "<STYLE >p{}</STYLE><li><a href='/'>1 &lt; 2</a> &amp;lt; 3 < 4": "1 < 2 &lt; 3 < 4",
        "kept<script>never closed": "kept",
        "<a " * 50_000: ("<a " * 50_000).strip(),
        "": "",
        None: None,
    }
    pages_df = create_local_dataframe(spark, [(html,) for html in cases], "html STRING")
    assert (
        dict(pages_df.select("html", extract_visible_text("html")).collect()) == cases
    )


def test_extracts_url_components_and_declared_language(spark):
    expected = [
        (
            "HTTP://user@WWW.A.Example.co.uk.:80/x",
            "a.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        ("https://blog.example.de?q=a@b", "blog.example.de", "example.de", "de"),
        ("http://192.0.2.1/", "192.0.2.1", "192.0.2.1", ""),
        ("no address", None, None, None),
    ]
    urls_df = create_local_dataframe(spark, [row[:1] for row in expected], "url STRING")
    hosts_df = urls_df.withColumn("host", extract_host("url"))
    assert_rows(
        hosts_df.select("*", extract_domain("host"), extract_tld("host")), expected
    )
    html_rows = [("<HTML class=a LANG='pt-BR'>",), ("<html><p lang=de>",)]
    declared_df = create_local_dataframe(spark, html_rows, "html STRING").select(
        extract_declared_language("html")
    )
    assert_rows(declared_df, [("pt-BR",), (None,)])
