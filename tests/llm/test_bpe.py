import hashlib
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swipebeat.llm import queries
from swipebeat.llm.bpe import (
    ByteBpe,
    WordTrie,
    decode_tokens,
    encode_texts,
    resolve_tokenizer_path,
)
from tests.comparing import assert_rows
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "\u0085",
    "\x1c",
    "à",
    "'s",
    "'",
    "the",
    "aaa",
    "7",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_corpus_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER_FILENAME)))


def encode_with_library(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_trie_stores_shared_prefixes_once():
    trie = WordTrie(pa.array(["then", "a", "there", "the", "that"]))
    assert trie.branches == [(0, b"a"), (0, b"that"), (2, b"e"), (3, b"n"), (3, b"re")]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text()).map(
            "".join
        )
    )
)
def test_encode_matches_library_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_encode_matches_library_across_unicode_planes_and_vocabulary(
    tokenizer, library
):
    code_points = [cp for cp in range(0, 0x110000, 23) if not 0xD800 <= cp < 0xE000]
    texts = [f"a{chr(cp)}'s 1{chr(cp)}'t" for cp in code_points]
    texts += [
        library.decode([token_id, (token_id * 7919) % 50_000])
        for token_id in range(50_256)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


@pytest.mark.parametrize("seed", range(5))
def test_encode_matches_library_with_overlapping_and_unreachable_merges(library, seed):
    rng = random.Random(seed)
    config = json.loads(library.to_str())
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        if (
            "".join(pair := rng.choices(tokens, k=2)) not in tokens
            and len("".join(pair)) < 7
        ):
            tokens.append("".join(pair))
            merges.append(pair)
    vocab = [token for token in config["model"]["vocab"] if len(token) == 1] + tokens[
        2:
    ]
    config["model"] |= {
        "vocab": {token: i for i, token in enumerate(vocab)},
        "merges": merges,
    }
    config["added_tokens"] = []
    texts = ["".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(2000)]
    expected = encode_with_library(Tokenizer.from_str(json.dumps(config)), texts)
    assert ByteBpe(config).encode(pa.array(texts)).to_pylist() == expected


def test_decode_matches_library_for_arbitrary_ids(tokenizer, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice((256, 51_000))) for _ in range(n % 12)]
        for n in range(500)
    ]
    actual = tokenizer.decode(
        pa.array([*id_lists, None, [None, -1]], pa.list_(pa.int32()))
    )
    assert actual.to_pylist() == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "token_ids", "decoded"
    )
    rows = decode_tokens(encode_texts(df, tokenizer), tokenizer).collect()
    texts = [row.text or "" for row in rows]
    assert len(rows) == len(edge_case_rows()) and [row.decoded for row in rows] == texts
    assert [row.token_ids for row in rows] == encode_with_library(library, texts)


def test_query_hashes_token_ids_and_decoded_texts(spark, small_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = queries.read_corpus_table(spark, small_dir).collect()
    encoded = zip(
        rows, encode_with_library(library, [row.text for row in rows]), strict=True
    )
    assert_rows(
        queries.token_digests(spark, small_dir),
        [
            (
                row.doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(row.text),
            )
            for row, ids in encoded
        ],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


def test_empty_table(spark, tokenizer):
    assert decode_tokens(
        encode_texts(documents(spark, []), tokenizer), tokenizer
    ).isEmpty()
