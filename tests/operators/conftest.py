import pytest

from tests.support.keyed import ID_DISTRIBUTIONS, frame, make_keyed_rows
from tests.support.sessions import LARGE_INPUT_SETTINGS, create_session_with_settings
from tidewheel.operators.blocks import split_into_blocks


@pytest.fixture(scope="module", params=["unsplit", *ID_DISTRIBUTIONS])
def keyed(spark, request):
    """Return ``(key, seq, v)`` rows and their blocks: once unsplit, then split for each ID distribution."""
    is_split = request.param != "unsplit"
    input_rows = make_keyed_rows(request.param)
    session = create_session_with_settings(
        spark, LARGE_INPUT_SETTINGS if is_split else {}
    )
    blocks = split_into_blocks(frame(session, input_rows), ["key"], ["seq"])
    assert blocks.any_split == is_split
    return input_rows, blocks
