"""Encoding texts by their pieces and the parts of these."""

from itertools import product

import pytest
from tokenizers import Tokenizer

from casework.llm.token_files import LibraryEncoder


@pytest.fixture
def definition(vocabulary_dir):
    with open(f"{vocabulary_dir}/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read()


def test_a_word_is_encoded_once_whatever_follows_it(definition):
    encoder = LibraryEncoder(definition)
    asked = []
    encode = encoder._by_part._encode
    encoder._by_part._encode = lambda parts: asked.extend(parts) or encode(parts)
    encoder(["So river river, river. river!\nriver; river"])
    assert asked.count(" river") == 1
    assert not [part for part in asked if "river" in part and not part.strip().isalpha()]


def test_texts_in_parts_equal_whole_texts(definition):
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    # Made-up texts of everything that can meet at a cut.
    signs = ["a", "It's", "é", "7", ".", "'", "'s", "_", " ", "\n", "\t", " ", "字", "<|endoftext|>"]
    texts = ["", None, " ", *map("".join, product(signs, repeat=4))]
    expected = [whole.encode(text or "", add_special_tokens=False).ids for text in texts]
    encoded = LibraryEncoder(definition)(texts)
    assert [list(memoryview(ids).cast("I")) for ids in encoded] == expected
