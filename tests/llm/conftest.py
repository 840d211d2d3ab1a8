import pytest

from ferrylane.llm import decontamination
from ferrylane.llm.latent_space import fit_latent_space, deserialize_passages
from tests.llm.corpora import build_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def corpus_dir(request) -> str:
    """Parametrize a test over the standard, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def fits(monkeypatch) -> list[tuple]:
    """Record the passage count and latent space of each fit during a contamination search."""
    calls = []

    def spy_fit_latent_space(rows, *args):
        space = fit_latent_space(rows, *args)
        calls.append((len(deserialize_passages(rows.toArrow()["passage"])), space))
        return space

    monkeypatch.setattr(decontamination, "fit_latent_space", spy_fit_latent_space)
    return calls
