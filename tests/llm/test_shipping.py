from carelake.llm.page_lines import Page
from carelake.llm.pair_tiles import count_pairs
from carelake.llm.periodic_runs import RunFinder
from carelake.llm.ranked_bytes import RankedDecoder, RankedEncoder
from carelake.llm.shingles import shingle_hashes
from carelake.llm.word_crf import WordCrf
from tests.support import assert_loads_without_library


def test_task_helpers_unpickle_without_carelake_installed():
    assert_loads_without_library(
        Page,
        RankedEncoder,
        RankedDecoder,
        RunFinder,
        WordCrf,
        count_pairs,
        shingle_hashes,
    )
