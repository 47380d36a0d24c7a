import random
from collections import Counter
from itertools import accumulate, groupby

from airtally.llm.corpus import END_ID
from airtally.llm.packing import SumOfSquaresPacker, pack_documents, assemble_sequences
from tests.builders import rows
from tests.llm.brute_force import document_bytes
from tests.llm.samples import sort_nulls_first, make_edge_case_documents


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng, packer, gaps = random.Random(1), SumOfSquaresPacker(20), []
    for size in (rng.randint(1, 20) for _ in range(400)):
        candidates = {
            bin_index: [*gaps[:bin_index], gap - size, *gaps[bin_index + 1 :]]
            for bin_index, gap in enumerate([*gaps, 20])
            if gap >= size
        }
        bin_index, offset = packer.place(size)
        gaps = candidates[bin_index]
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidates.values()))
        assert offset + size + gaps[bin_index] == 20


def test_packing_overhead_is_below_3_percent():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(1024)
    sizes = sorted((int(rng.lognormvariate(6.4, 1)) % 1024 + 1 for _ in range(10_000)))[
        ::-1
    ]
    for size in sizes:
        packer.place(size)
    assert packer.bins < 1.03 * sum(sizes) / 1024


def test_packs_each_token_once_and_splits_only_long_documents(
    odd_docs, tokenizer, tiny_batches
):
    capacity, expected = 200, []
    for doc_id, text in make_edge_case_documents():
        content = document_bytes(text)
        stops = range(len(content) // 4, 0, -capacity)[::-1]
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    content[4 * start : 4 * stop],
                )
            )

    def pack(docs):
        return pack_documents(
            docs, tokenizer, END_ID, capacity, documents_per_packer=20
        )

    chunks = pack(odd_docs)
    assert rows(chunks.drop("sequence_id", "offset")) == sort_nulls_first(expected)
    assert rows(pack(odd_docs.repartition(5))) == (all_rows := rows(chunks))
    assert rows(chunks.filter("length < 9")) == [row for row in all_rows if row[3] < 9]

    expected_sequences = []
    for sequence_id, sequence_chunks in groupby(
        rows(chunks, "sequence_id", "offset", "ids"), lambda r: r[0]
    ):
        _, offsets, contents = zip(*sequence_chunks)
        *starts, end = accumulate(
            (len(content) // 4 for content in contents), initial=0
        )
        assert list(offsets) == starts and end <= capacity
        expected_sequences.append((sequence_id, b"".join(contents), starts))
    assert rows(assemble_sequences(chunks)) == expected_sequences
