"""Token ids of texts cut into pieces, against the ids of whole texts. All texts are made up."""

import os

import pyarrow as pa
import pytest

from blockwatch.llm.token_ids import TokenEncoder


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokens(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), encoding="utf-8") as file:
        return TokenEncoder(file.read())


def test_a_word_is_encoded_once_whatever_mark_follows_it(tokens):
    tokens.encode(pa.array(["the river, the river. The river; a river"]))
    assert [piece for piece in tokens.known if "river" in piece] == [" river"]


def test_ids_equal_those_of_whole_texts(tokens):
    rare = tokens.rare[0]
    texts = [None, "", " ", "They're here;it's  café.́ á, b…. x_y", f"a{rare}{rare.upper()}, b{rare}s{rare}", rare.strip(),
             "end. \n", ".com 'S <|endoftext|>. a,b", "a.　b, c.", "<|ENDOFTEXT|>. a"]
    ids, first = tokens.encode(pa.array(texts))
    whole = [tokens.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == whole
    assert tokens.counts(pa.array(texts)).tolist() == [len(x) for x in whole]
