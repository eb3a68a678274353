"""CLI entry point for the corpus jobs: `python -m tallyhouse.llm JOB SOURCE [--output FOLDER] [options]`."""

from tallyhouse import cli
from tallyhouse.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.byte_pair_round_trip,
        jobs.identify_languages,
        jobs.nearest_embeddings,
        jobs.remove_repeated_passages,
        jobs.archive_pages,
        jobs.sketch_documents,
        jobs.pack_documents,
        jobs.find_licenses,
        jobs.find_personal_data,
        jobs.find_near_duplicates,
    )
}

if __name__ == "__main__":
    cli.main(jobs=JOBS)
