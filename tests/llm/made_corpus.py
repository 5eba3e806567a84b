"""Documents made up for tests of the classifiers, in an invented vocabulary."""

import random


def made_documents(rows: int, seed: int = 1):
    """(doc_id, text, lang, quality, toxic): junk has symbols, toxic texts hold a made-up insult."""
    chooser = random.Random(seed)
    ordinary = ["".join(chooser.choice("aeioulmnrst") for _ in range(5)) for _ in range(400)]
    insults = {"en": ["zorgface", "blarghead"], "xx": ["krumpfo", "krumpfi"]}
    found = []
    for i in range(rows):
        lang, good, toxic = chooser.choice(["en", "xx"]), chooser.random() < 0.7, chooser.random() < 0.3
        words = [chooser.choice(ordinary) for _ in range(chooser.randrange(20, 200))]
        if not good:
            words = [word + chooser.choice(["!!", "$$$", "&&&"]) if chooser.random() < 0.6 else word for word in words]
        if toxic:
            for _ in range(3):
                words.insert(chooser.randrange(len(words)), chooser.choice(insults[lang]))
        found.append((i, " ".join(words), lang, int(good), int(toxic)))
    return found
