"""Street blocks: sewing segments, numbering blocks."""

from blockwatch.operators import streets as S


def test_reversed_segments_join():
    coords, length = S.longest_piece([[(0, 0), (1, 0)], [(2, 0), (1, 0)]])
    assert length == 2 and {coords[0], coords[-1]} == {(0, 0), (2, 0)}


def test_gap_keeps_longer_piece():
    coords, length = S.longest_piece([[(0, 0), (1, 0)], [(5, 0), (8, 0)]])
    assert length == 3 and set(coords) == {(5, 0), (8, 0)}


def test_y_junction_ends_chains():
    arms = [[(0, 0), (0, 5)], [(0, 0), (3, 0)], [(0, 0), (-1, 0)]]
    coords, length = S.longest_piece(arms)
    assert length == 5


def test_ring_is_one_line():
    ring = [[(0, 0), (1, 0)], [(1, 0), (1, 1)], [(1, 1), (0, 1)], [(0, 1), (0, 0)]]
    coords, length = S.longest_piece(ring)
    assert length == 4 and len(coords) == 5


def test_equal_lengths_go_to_smallest_end_vertex():
    coords, _ = S.longest_piece([[(10, 0), (11, 0)], [(0, 5), (1, 5)]])
    assert min(coords) == (0, 5)


def test_block_ids_binary_order(spark):
    rows = [("N 5TH ST", 100), ("N 27TH ST", 0), ("E MAIN ST", 0), ("N 27TH ST", 100), ("n lower", 0)]
    blocks = spark.createDataFrame(rows, "street_name string, block_number bigint")
    got = {(r.street_name, r.block_number): r.segment_id for r in S.block_ids(blocks).collect()}
    assert got == {("E MAIN ST", 0): 0, ("N 27TH ST", 0): 1, ("N 27TH ST", 100): 2, ("N 5TH ST", 100): 3,
                   ("n lower", 0): 4}


def test_street_blocks_rollup_matches_segments(spark, sf001):
    from blockwatch import jobs
    blocks = jobs.street_blocks(spark, sf001)
    rollup = jobs.block_rollup(spark, sf001)
    assert blocks.count() == rollup.count()
    assert blocks.where("geometry is null").count() == 0
