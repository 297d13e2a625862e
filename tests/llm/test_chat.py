"""Dialogues seen from every participant; the turns are made up for the test."""

from farebox.llm.chat import rotate_perspectives


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "É?"), (2, None, None, "x"), (3, 0, "system", "alone")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    views = {}
    for r in sorted(rows, key=lambda r: r.start):
        view = views.setdefault((r.conv_id, r.perspective), ["", []])
        assert r.start == len(view[0])
        view[0] += r.rendered
        if r.trained:
            view[1].append(view[0][r.learn_start : r.learn_end])
    system = "<|im_start|>system\nBe kind<|im_end|>\n"
    assert views[1, "ann"] == [
        system + "<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\nÉ?<|im_end|>\n", ["Hi", "É?"],
    ]
    assert views[1, "bob"][1] == [""] and views[2, "unknown"][1] == ["x"]
    assert set(views) == {(1, "ann"), (1, "bob"), (2, "unknown")}
