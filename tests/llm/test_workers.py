"""What Python workers keep between tasks, and how they encode words."""

import time
import weakref

import numpy as np

from casework.llm import workers
from casework.llm.token_files import LibraryEncoder


class State:
    pass


def test_tasks_share_a_state_that_idle_workers_drop(monkeypatch):
    monkeypatch.setattr(workers, "KEPT_SECONDS", 0.5)
    state = workers.worker_state("job", State)
    assert workers.worker_state("job", State) is state
    left = weakref.ref(state)
    del state
    end = time.monotonic() + 30
    while left() is not None and time.monotonic() < end:
        time.sleep(0.05)
    assert left() is None


def test_words_go_through_the_library_together(vocabulary_dir):
    """Made-up text with line ends and runs of spaces, which are encoded apart."""
    class Counted:
        texts = 0

        def __init__(self, library):
            self._library = library

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self._library.encode_batch_fast(texts, **options)

    with open(f"{vocabulary_dir}/byte_bpe_50k.json", encoding="utf-8") as file:
        encoder = LibraryEncoder(file.read())
    library = encoder._tokenizer
    counted = encoder._tokenizer = Counted(library)
    texts = [" ".join(f"w{i}é,\n{i}" for i in range(500)), "a  b \n c   ", " it's", "", None]
    ids = [np.frombuffer(found, "<u4").tolist() for found in encoder(texts)]
    assert ids == [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert counted.texts < 20
