import os
import threading
import time
from datetime import datetime
from pathlib import Path

import pytest

from leadlens.operators import pages
from leadlens.operators.completions import RequestLog, request_completions
from leadlens.operators.sites import ReplyStore
from leadlens.operators.taxonomy import Taxonomy
from leadlens.plans import domains, live_rooms
from leadlens.sources import schemas
from leadlens.sources.csv_files import read_csv
from leadlens.sources.workbooks import read_workbooks
from tests.support import create_df, physical_plan, read_records, collect_sorted_tuples

LINK = '<a href="/user/7/">'
NAME = '<b class="nickname">N</b>'
VIEWERS = '<i class="online-count">3</i>'
CARD_OPEN_TAG = '<div class="live-card-wrapper">'
COMPLETE_CARD_HTML = f"{CARD_OPEN_TAG}{LINK}</a>{NAME}{VIEWERS}</div>"


def make_model_response(reply_id, content, result, day):
    """Build a synthetic model response row."""
    return reply_id, content, result, datetime(2025, 6, day)


def make_recording_client(call_log_path: Path):
    """Return a factory for a fake model client that echoes the prompt's last field and logs each request to a file."""

    def complete(prompt):
        last_field = prompt.rpartition("|")[2]
        with call_log_path.open("a") as log_file:
            log_file.write(last_field + "\n")
        if "broken" in last_field:
            raise TimeoutError
        return last_field

    return lambda: complete


@pytest.mark.parametrize(
    "terms, text, expected",
    [
        (("car", "car loan"), "car loan and car", ["car", "car"]),
        (("car loan", "car"), "car loan and Car", ["car loan"]),
        (
            ("C++", "a.b", "(x)", r"\E", "Q&A #1"),
            r"axb C++ (x)\E a.b Q&A #1",
            ["C++", "(x)", r"\E", "a.b", "Q&A #1"],
        ),
        ((), "anything", []),
        (("a",), None, []),
    ],
)
def test_terms_match_literally_in_list_order(spark, terms, text, expected):
    df = create_df(spark, "text string", [(text,)])
    assert df.select(Taxonomy(terms).matches(df.text)).first()[0] == expected


def test_prompts_contain_terms_followed_by_site(spark, awkward_dir):
    term_records = sorted(
        read_records(awkward_dir, "taxonomy_terms"),
        key=lambda record: record["line_no"],
    )
    terms = "|".join(record["feature"] for record in term_records if record["feature"])
    sites_by_id = {
        row["row_id"]: (row["main_domain"], row["site_name"])
        for row in read_records(awkward_dir, "web_domains")
    }
    prompts = domains.build_domain_prompts(spark, awkward_dir).collect()
    assert len(prompts) == len(sites_by_id) and {row.terms for row in prompts} == {
        terms
    }
    for row in prompts:
        if None in sites_by_id[row.row_id]:
            assert row.content is row.prompt is None
        else:
            assert (
                row.content == "|".join(sites_by_id[row.row_id])
                and row.content in row.prompt.partition(terms)[2]
            )


def test_request_concurrency_is_limited_to_five(spark):
    def make_client():
        active_threads = set()

        def complete(prompt):
            active_threads.add(threading.get_ident())
            time.sleep(0.02)
            concurrency = len(active_threads)
            active_threads.discard(threading.get_ident())
            return str(concurrency)

        return complete

    requests_df = spark.range(40, numPartitions=1).selectExpr(
        "string(id) AS content", "'' AS prompt"
    )
    assert (
        1
        < max(
            int(row.result)
            for row in request_completions(requests_df, make_client).collect()
        )
        <= 5
    )


def test_resumed_run_does_not_repeat_completed_requests(spark, tmp_path):
    call_log_path = tmp_path / "journal.txt"
    log_dir = str(tmp_path / "log")
    make_client = make_recording_client(call_log_path)

    def fail_after_first_batch():
        if os.path.exists(f"{log_dir}/commits"):
            raise RuntimeError("stopped")
        return make_client()

    requests_df = spark.range(30).selectExpr(
        "string(id) AS content", "string(id) AS prompt"
    )
    with pytest.raises(Exception, match="stopped"):
        RequestLog(spark, log_dir).work_off(
            requests_df, fail_after_first_batch, tasks=2, requests_per_task=5
        )
    assert 0 < len(call_log_path.read_text().split()) < 30
    results_df = RequestLog(spark, log_dir).work_off(requests_df, make_client)
    assert collect_sorted_tuples(results_df) == sorted(
        (str(i), str(i), None) for i in range(30)
    )
    assert sorted(map(int, call_log_path.read_text().split())) == list(range(30))


def test_request_log_compacts_batch_files(spark, tmp_path):
    requests_df = spark.range(160).selectExpr(
        "string(id) AS content", "string(id) AS prompt"
    )
    request_log = RequestLog(spark, str(tmp_path / "log"))
    call_log_path = tmp_path / "journal.txt"
    results_df = request_log.work_off(
        requests_df, make_recording_client(call_log_path), tasks=2, requests_per_task=10
    )
    assert (
        results_df.count() == len(call_log_path.read_text().split()) == 160
        and len(results_df.inputFiles()) == 1
    )


def test_classification_requests_only_sites_without_stored_response(spark, tmp_path):
    sites = [
        ("a", "known"),
        ("b", "car loan"),
        ("b", "car loan"),
        ("c", "broken"),
        (None, "orphan"),
        ("d", "blank"),
    ]
    site_rows = [(row_id, *site) for row_id, site in enumerate(sites)]
    responses = [
        make_model_response(1, "a|known", "loan, car, loan", 2),
        make_model_response(2, "a|known", "old", 1),
        make_model_response(3, "b|car loan", None, 1),
        make_model_response(4, "d|blank", "", 1),
    ]
    sites_df = create_df(
        spark, "row_id bigint, main_domain string, site_name string", site_rows
    )
    sites_df.write.parquet(f"{tmp_path}/web_domains.parquet")
    create_df(spark, schemas.DOMAIN_REPLIES, responses).write.parquet(
        f"{tmp_path}/domain_replies.parquet"
    )
    (tmp_path / "terms.txt").write_text("loan\ncar\n")
    make_client = make_recording_client(tmp_path / "journal.txt")
    job_args = (
        spark,
        str(tmp_path),
        make_client,
        f"{tmp_path}/out",
        f"{tmp_path}/terms.txt",
    )

    classified_df = domains.classify_domains(*job_args)
    assert collect_sorted_tuples(classified_df) == [
        ("a|known", "loan, car, loan", "stored", "car|loan"),
        ("b|car loan", "car loan", "asked", "car|loan"),
        ("c|broken", None, "failed", ""),
        ("d|blank", "", "stored", ""),
    ]
    assert collect_sorted_tuples(
        read_workbooks(
            spark, f"{tmp_path}/out/site_class_workbooks/xlsx", classified_df.schema
        )
    ) == collect_sorted_tuples(classified_df)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine/incomplete_sites")
    ) == [(4, None, "orphan")]
    assert collect_sorted_tuples(domains.resume_domain_requests(*job_args)) == [
        ("b|car loan", "ok", "car loan", None, 1),
        ("c|broken", "failed", None, "TimeoutError: ", 0),
    ]
    assert sorted((tmp_path / "journal.txt").read_text().splitlines()) == [
        "broken",
        "broken",
        "car loan",
    ]


def test_reply_store_handles_overlapping_and_late_batches(spark, tmp_path):
    responses = [
        make_model_response(1, "a", "new", 5),
        make_model_response(2, "a", None, 9),
        make_model_response(3, "a", "late", 1),
        make_model_response(4, "b", None, 1),
    ]
    store = ReplyStore(spark, str(tmp_path))
    for batch in (responses[2:], responses[:3], [], responses):
        store.merge(create_df(spark, schemas.DOMAIN_REPLIES, batch))
    assert collect_sorted_tuples(store.read()) == [
        ("a", 1, "new", datetime(2025, 6, 5), 3, 1),
        ("b", None, None, None, 1, 1),
    ]


@pytest.mark.parametrize(
    "html, expected",
    [
        (None, []),
        (
            f"<!-- {COMPLETE_CARD_HTML} --><script>{COMPLETE_CARD_HTML}</script><p class=live-card-wrapper-x>{NAME}",
            [],
        ),
        (
            f"{NAME}{CARD_OPEN_TAG}{LINK}</a>{VIEWERS}</div>{COMPLETE_CARD_HTML}",
            ["no account name", ("N", "7", "3")],
        ),
        (f"{CARD_OPEN_TAG}{LINK}{NAME}</div>{VIEWERS}", ["no viewer count"]),
        (f"{CARD_OPEN_TAG}{NAME}{VIEWERS}", ["no link"]),
        (
            f"{CARD_OPEN_TAG}<a name=top></a>{LINK}{NAME}{VIEWERS}",
            ["link without a path"],
        ),
        (
            f"{CARD_OPEN_TAG}{LINK}{VIEWERS}<p class='x nickname'>&nbsp;A<em>&amp;</em><br>B </span></div>C",
            [("A&B", "7", "3")],
        ),
        (
            f"{CARD_OPEN_TAG}{LINK}<img class=nickname>no<B CLASS=online-count>1.2万",
            [("", "7", "1.2万")],
        ),
        (f"{CARD_OPEN_TAG}{LINK}{NAME}<i class=online-count>3</", [("N", "7", "3")]),
        (f"{COMPLETE_CARD_HTML}<!-- <p>{COMPLETE_CARD_HTML}", [("N", "7", "3")]),
        (f"<![unknown]>{COMPLETE_CARD_HTML}", [("N", "7", "3")]),
        (
            f"{CARD_OPEN_TAG}<a href='/outer/'></a>{COMPLETE_CARD_HTML}",
            [("N", "outer", "3"), ("N", "7", "3")],
        ),
    ],
)
def test_extract_cards_handles_malformed_html(spark, html, expected):
    cards = pages.extract_cards(
        create_df(spark, "id int, html string", [(1, html)]), ["id"]
    ).collect()
    assert [
        card.reason or (card.account_name, card.account_id, card.viewers)
        for card in cards
    ] == expected
    assert [card.card_no for card in cards] == list(range(1, len(cards) + 1))


def test_extract_cards_handles_truncation_at_any_offset(spark):
    html = f"<!-- {COMPLETE_CARD_HTML} --><script>{COMPLETE_CARD_HTML}</script><![if x]>{COMPLETE_CARD_HTML}"
    truncated_df = create_df(
        spark,
        "id int, html string",
        [(end, html[:end]) for end in range(len(html) + 1)],
    )
    cards_df = pages.filter_accepted_cards(
        pages.extract_cards(truncated_df, ["id"])
    ).drop("id")
    assert collect_sorted_tuples(
        cards_df.distinct(), "card_no", "account_name", "viewers"
    ) == [(1, "N", ""), (1, "N", "3")]


def test_each_page_is_parsed_once(spark):
    cards_df = pages.extract_cards(
        create_df(spark, "id int, html string", [(1, COMPLETE_CARD_HTML)]), ["id"]
    )
    assert (
        physical_plan(pages.filter_accepted_cards(cards_df)).count("ArrowEvalPython")
        == 1
    )


def test_exported_cards_round_trip_through_csv(spark, data_dir, tmp_path):
    cards_df = live_rooms.export_live_rooms(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "live_rooms"), cards_df.schema).fillna("")
    ) == collect_sorted_tuples(cards_df)
    assert all(
        row.home_url.startswith("https://live.example") for row in cards_df.collect()
    )
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine" / "rejected_cards"))
    assert (
        rejected_df.columns == ["page_id", "card_no", "reason"]
        and 0 < rejected_df.count() < cards_df.count()
    )
