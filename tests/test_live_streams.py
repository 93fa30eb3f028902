"""The producer and the board linked by a topic, the report log, and the state that remembers positions."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute as B
from streamtally.plans.draws import read_draws, read_rules
from streamtally.sources.topics import read_topic
from streamtally.streaming import jobs as J
from streamtally.streaming.replay import stage_topic
from streamtally.streaming.seen import covered, merged, once_per_position
from test_draw_jobs import check, first_rules


@given(st.lists(st.lists(st.integers(0, 40)), max_size=6))
def test_intervals_hold_the_positions_seen(batches):
    seen, first, last = set(), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for batch in batches:
        positions = np.unique(np.array(batch, dtype=np.int64))
        assert covered(positions, first, last).tolist() == [p in seen for p in positions.tolist()]
        first, last = merged(positions[~covered(positions, first, last)], first, last)
        seen |= set(batch)
        assert [p for a, b in zip(first, last) for p in range(a, b + 1)] == sorted(seen)
        assert (first[1:] > last[:-1] + 1).all()


def test_state_grows_with_gaps_not_with_records(spark, scratch):
    positions = [p for p in range(5000) if p not in (700, 701, 3000)]
    random.Random(1).shuffle(positions)
    for part in (positions[:3000], positions[2000:], positions[:100]):  # parts of it twice
        spark.createDataFrame([(p,) for p in part], "p long").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema("p long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    once = once_per_position(stream, [], F.col("p"), stretch=1000)
    q = once.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.p for r in spark.read.parquet(f"{scratch}/out").collect()) == sorted(positions)
    state = spark.read.format("statestore").load(f"{scratch}/ck").collect()
    assert len(state) == 5
    assert sum(len(r.value["groupState"]["first"]) for r in state) == 6


def test_either_side_of_a_topic_may_restart(spark, odd_dir, scratch):
    rules = first_rules(odd_dir)
    attempts = [{"label": B.label(d["chosen_evolution"]), "success": check(rules, d["chosen_evolution"], d["chosen_action"])[1]} for d in B.load(odd_dir, "evo_draws")]
    draws, topic = read_draws(spark, odd_dir).cache(), J.open_topic_folder(spark, f"{scratch}/topic")

    def submit(part):
        draws.where(F.pmod(F.hash("draw_id"), F.lit(3)) == part).coalesce(2).write.mode("append").parquet(f"{scratch}/draws")

    def produce(target=topic):
        J.live_producer(spark, f"{scratch}/draws", read_rules(spark, odd_dir), target, f"{scratch}/producer")

    J.live_board(spark, topic, f"{scratch}/consumer")  # nothing is published yet
    submit(0)
    produce()
    J.live_board(spark, topic, f"{scratch}/consumer")
    submit(1)

    def cut_off(rows):
        rows.limit(50).count()
        raise ConnectionError("made up for the test")

    try:
        produce(cut_off)  # stops within a batch, after it was numbered
        raise AssertionError("the producer should have stopped")
    except Exception as e:
        assert "made up for the test" in str(e)
    produce()
    submit(2)
    produce()
    # A batch that reached the topic twice, as after a lost acknowledgement.
    again = spark.read.schema(J.ENVELOPE).parquet(topic).where("offset % 5 = 0").withColumn("offset", F.col("offset") + 1_000_000).cache()
    assert again.count() > 0
    again.write.mode("append").parquet(topic)
    J.live_board(spark, topic, f"{scratch}/consumer", files_per_batch=3)
    got = {r.label: (r.attempts, r.successes, r.success_rate_pct, r.rank) for r in J.leaderboard_result(spark, f"{scratch}/consumer").collect()}
    assert got == {r["label"]: (r["attempts"], r["successes"], r["success_rate_pct"], r["rank"]) for r in B.board(attempts)}
    assert sum(v[0] for v in got.values()) == len(attempts)


def test_every_report_follows_from_its_offsets(spark, odd_dir, scratch):
    for kind, attempts in (("csv", B.csv_attempts(odd_dir)), ("json", B.json_attempts(odd_dir))):
        src, out = f"{scratch}/{kind}/src", f"{scratch}/{kind}/out"
        topic = read_topic(spark, odd_dir, f"evo_{kind}_topic")
        middle = topic.agg(F.expr("percentile_disc(0.5) within group (order by offset)")).first()[0]
        for i, part in enumerate((F.col("offset") <= middle, F.col("offset") > middle)):
            stage_topic(spark, topic.where(part), src, f"{scratch}/{kind}/w{i}", 2)
            J.report_log(spark, src, out, kind, trigger=None)
        reports = {}
        for r in J.report_log_result(spark, out).collect():
            reports.setdefault(r.report_no, []).append(r)
        assert sorted(reports) == [1, 2, 3, 4]
        before = {}
        for number in sorted(reports):
            ends = {p.partition: p.next_offset for p in reports[number][0].next_offsets}
            assert all(ends[p] >= n for p, n in before.items())
            before = ends
            board = B.board([a for a in attempts if a["offset"] < ends.get(a["partition"], 0)])
            listed = board[:5] + ([board[-1]] if kind == "json" and len(board) > 5 else [])
            totals = (sum(b["attempts"] for b in board), sum(b["successes"] for b in board))
            want = [(b["rank"], b["label"], b["attempts"], b["successes"], b["success_rate_pct"], *totals) for b in listed]
            assert sorted((r.rank, r.label, r.attempts, r.successes, r.success_rate_pct, r.total, r.success) for r in reports[number]) == want
        assert ends == {r[0]: r[1] + 1 for r in topic.groupBy("partition").agg(F.max("offset")).collect()}
