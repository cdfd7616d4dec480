"""Word hashes of texts that are hashed in several runs. All texts are made up for the tests."""

import resource

import numpy as np

from quotelens.llm import wordhash


def test_runs_do_not_change_hashes(monkeypatch):
    random = np.random.default_rng(1)
    texts = [None, "", " \n", "one", "x" * 300, *["".join(random.choice(list("aBc é漢\t\n  "), random.integers(0, 400))) for _ in range(60)]]
    whole = wordhash.hash_words(texts)
    for run in (1, 7, 100):
        monkeypatch.setattr(wordhash, "RUN", run)
        parts = wordhash.hash_words(texts)
        assert (parts[0] == whole[0]).all() and parts[1].tolist() == whole[1].tolist()
    ascii_words = [len((t or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")) - (t or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ").count("") for t in texts]
    assert whole[1].tolist() == ascii_words


def test_memory_does_not_follow_the_length_of_a_text():
    text = "some words of a very long text " * 1_000_000
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    _, counts = wordhash.hash_words([text])
    assert counts.tolist() == [7_000_000]
    # 56 MB of hashes, twice while they are put together; the whole text at once took over 1,200 MB.
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300_000
