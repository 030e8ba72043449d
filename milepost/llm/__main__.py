"""Command-line interface for the corpus jobs: ``python -m milepost.llm JOB ROOT [options]``."""

from collections.abc import Sequence

from milepost import cli
from milepost.llm import jobs

_JOBS = [
    jobs.toxicity_scores,
    jobs.near_duplicate_texts,
    jobs.repeated_passages,
    jobs.personal_data,
    jobs.packed_sequences,
    jobs.token_round_trip,
    jobs.language_scores,
    jobs.leaked_secrets,
    jobs.document_fingerprints,
    jobs.likeness_to_next,
    jobs.near_duplicate_embeddings,
    jobs.best_matching_vectors,
    jobs.benchmark_like_sample,
    jobs.filter_interactions,
]


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in _JOBS}
    cli.main(
        argv,
        cli.build_parser(
            jobs_by_name, "milepost.llm", "Examine a corpus of training texts."
        ),
    )


if __name__ == "__main__":
    main()
