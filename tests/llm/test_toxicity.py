import tracemalloc

import numpy as np

from txweave.llm import toxicity


def test_fitting_takes_little_more_memory_than_the_terms():
    # Made-up hashes: 200 documents of 10,000 terms each, of which toxic ones have one in common.
    rng = np.random.default_rng(5)
    features = [rng.choice(60_000, 10_000, replace=False).astype(np.uint32) for _ in range(200)]
    toxic = np.arange(200) % 2
    for own in features[1::2]:
        own[0] = 4_000_000_000
    tracemalloc.start()
    machine = toxicity.fit_terms(features, toxic.astype(np.float32), (1.0, 1.0), rounds=20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * sum(own.nbytes for own in features)
    assert machine.terms[np.argmax(machine.weights)] == 4_000_000_000
