import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stayscore.llm.addressable_codes import DacReader, encode_values
from stayscore.llm.token_files import read_token_files, lookup_tokens, write_token_files
from stayscore.llm.tokenizing import TextEncoder, CachedWordEncoder
from stayscore.runtime.frames import create_local_dataframe
from stayscore.storage.commits import get_published_folder
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_words


def _get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("count", "distinct"), [(0, 1), (1, 1), (512, 300), (200_000, 90_000)]
)
def test_dac_reader_supports_random_access(count, distinct):
    values = (
        np.random.default_rng(count).integers(distinct, size=count).astype(np.uint32)
    )
    encoded, read_sizes = encode_values(values), []

    def read_range(offset: int, length: int) -> bytes:
        read_sizes.append(length)
        return encoded[offset : offset + length]

    reader = DacReader(read_range)
    assert [reader[index] for index in range(0, count, 7)] == values[::7].tolist()
    assert max(read_sizes) <= 64 and len(reader) == count
    assert reader.decode().tolist() == values.tolist()


def test_skewed_values_compress_to_just_over_one_byte_each():
    values = (np.random.default_rng(0).zipf(1.5, 100_000) * 7_919 % 50_000).astype(
        np.uint32
    )
    assert len(encode_values(values)) < 1.35 * len(values)


@pytest.mark.parametrize(
    ("name", "kind"),
    [("word_bpe_49k.json", CachedWordEncoder), ("byte_bpe_50k.json", TextEncoder)],
)
def test_encoder_matches_tokenizers_library_on_adversarial_text(name, kind):
    rng = random.Random(9)
    tokenizer = Tokenizer.from_file(_get_tokenizer_path(name))
    fragments = [*" \t\n\v\f\r\x1c\x85\xa0　\0J̌́Σİ'sa1.,", "<|endoftext|>"]
    latin = [*map(chr, range(0x250)), *" " * 150, *".,;:!?#$%&*" * 15]
    texts = [
        None,
        "",
        *("".join(rng.choices(pool, k=14)) for pool in [fragments, latin] * 1_500),
    ]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoder = kind(_get_tokenizer_path(name))
    ids, counts = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert [len(part) for part in encoder.encode(pa.array([None, ""]))] == [0, 2]


def test_token_files_store_all_rows_in_id_order_with_random_access(spark, tmp_path):
    rng = random.Random(10)
    path = _get_tokenizer_path("word_bpe_49k.json")
    root = f"{tmp_path}/a b%20"
    rows = [
        (n, " ".join(generate_words(rng, 30))) for n in rng.sample(range(-99, 99), 60)
    ] + make_edge_case_rows(100)
    rows.append((99, "long " * 500_000))
    write_token_files(
        documents(spark, rows), root, CachedWordEncoder(path), 2, 3, 1_000
    )
    Path(
        get_published_folder(spark, root), "tokens/left-by-a-lost-task.dac"
    ).write_bytes(b"half a file")

    actual = sorted(
        read_token_files(spark, root).toArrow().to_pylist(), key=lambda r: r["start"]
    )
    tokenizer = Tokenizer.from_file(path)
    expected = [(n, [*tokenizer.encode(text or "").ids, 2]) for n, text in rows]
    assert sort_rows((row["doc_id"], row["ids"]) for row in actual) == sort_rows(
        expected
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row["doc_id"] for row in actual] == [*non_null_ids, None, None, None]
    offsets = itertools.accumulate((row["n_tokens"] for row in actual), initial=0)
    assert [row["start"] for row in actual] == list(offsets)[:-1]

    stream = [token for row in actual for token in row["ids"]]
    valid_positions = {
        *rng.sample(range(len(stream)), 200),
        *(row["start"] for row in actual),
    }
    positions_df = create_local_dataframe(
        spark, zip([*valid_positions, -1, len(stream), None]), "position bigint"
    )
    assert dict(lookup_tokens(positions_df, root).collect()) == {
        pos: stream[pos] for pos in valid_positions
    }
