"""List superseded warehouse paths. The library itself never deletes them."""

from __future__ import annotations

from ordermart.sources.warehouse import RELEASES_DIR, Warehouse


def list_superseded_paths(warehouse: Warehouse, keep_releases: int = 2) -> list[str]:
    """Return expired release manifests and unreferenced folders for a retention job to delete.

    Call this only while no job is writing: the folders of an unpublished draft are listed too.
    """
    if keep_releases < 1:
        raise ValueError("The current release has to be kept.")
    root = warehouse.folder
    manifests = root.names(f"{RELEASES_DIR}/*.json")
    referenced = {
        f"{name}/{folder}"
        for manifest in manifests[-keep_releases:]
        for name, table in warehouse.release(
            int(manifest.removesuffix(".json"))
        ).tables.items()
        for folder in table.folders
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
    superseded = [
        f"{RELEASES_DIR}/{manifest}" for manifest in manifests[:-keep_releases]
    ]
    for table in root.names("[^_]*"):
        for version in (f"{table}/{name}" for name in root.names(f"{table}/version=*")):
            if version in referenced_parents:
                partitions = (
                    f"{version}/{name}" for name in root.names(f"{version}/*=*")
                )
                superseded += [
                    partition for partition in partitions if partition not in referenced
                ]
            elif version not in referenced:
                superseded.append(version)
    return [f"{warehouse.root}/{path}" for path in superseded]
