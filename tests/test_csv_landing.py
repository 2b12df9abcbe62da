"""Landing raw CSV exports: encodings, quoting, positions and line numbers."""

from __future__ import annotations

import csv
import io

from campuslens.sources.csv_landing import ADMISSION_POSITIONS, land_csv_files
from campuslens.sources.tables import ADMISSION_TEXT_COLUMNS


def _admission_rows():
    # Rows made up for the test: short, long, quoted separators, accents, empty fields.
    header = [f"col_{i}" for i in range(113)]
    header[2], header[3] = "cod_uai ", "Nom_Etab"
    rows = []
    for k in range(40):
        r = [f"v{k}_{i}" for i in range(113)]
        r[2] = f"10000{k:02d}A"
        r[3] = f'Lycée "des Prés"; site {k}' if k % 7 == 0 else f"Université n°{k}"
        r[17], r[18] = str(10 + k), "" if k % 5 == 0 else str(100 + k)
        rows.append(r)
    rows.append(["2023", "Public", "1000099Z"])
    rows.append([f"x{i}" for i in range(120)])
    return header, rows


def _write(path, header, rows, encoding):
    buf = io.StringIO()
    w = csv.writer(buf, delimiter=";", quotechar='"', lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    path.write_bytes(buf.getvalue().encode(encoding))


def test_utf8_and_latin1_files_land_with_positions_and_line_numbers(spark, tmp_path):
    header, rows = _admission_rows()
    _write(tmp_path / "a_utf8.csv", header, rows, "utf-8")
    _write(tmp_path / "b_latin1.csv", header, rows, "latin-1")
    _write(tmp_path / "c_bom.csv", header, rows, "utf-8-sig")
    out = land_csv_files(spark, [str(tmp_path / "*.csv")], "admissions", 2023)
    files = {r.path.rsplit("/", 1)[-1]: r for r in out["landed_files"].collect()}
    assert {k: v.declared_encoding for k, v in files.items()} == {
        "a_utf8.csv": "utf-8", "b_latin1.csv": "latin-1", "c_bom.csv": "utf-8"}
    heads = {}
    for r in out["file_headers"].collect():
        heads.setdefault(r.file_id, {})[r.col_index] = r.header
    for f in files.values():
        got = [heads[f.file_id][i] for i in range(len(heads[f.file_id]))]
        assert got == header
    lines = out["admission_lines"].collect()
    assert len(lines) == 3 * len(rows)
    for f in files.values():
        mine = sorted((r for r in lines if r.file_id == f.file_id), key=lambda r: r.line_no)
        assert [r.line_no for r in mine] == list(range(1, len(rows) + 1))
        for r, want in zip(mine, rows):
            assert r.n_fields == len(want)
            for name, pos in zip(ADMISSION_TEXT_COLUMNS, ADMISSION_POSITIONS):
                expected = want[pos] if pos < len(want) else None
                assert (getattr(r, name) or "") == (expected or ""), (name, r.line_no)


def test_csv_files_load_end_to_end_into_queries(spark, tmp_path, sf0001):
    from campuslens.plans import admissions, load
    from campuslens.sources.csv_landing import write_landing
    from campuslens.sources.tables import WAREHOUSE_TABLES

    # Admission lines made up for the test: two institutions, three programmes.
    header = [f"col_{i}" for i in range(113)]
    rows = []
    for k, (uai, name, track, rate) in enumerate([
            ("1000001A", "Université de Test", "Licence - Droit", "12.5"),
            ("1000001A", "Université de Test", "Licence - Droit", "10"),
            ("1000002B", "IUT de Test", "BUT - Informatique", "30,5"),
            ("1000002B", "IUT de Test", "BUT - Informatique parcours B", "40")]):
        r = [""] * 113
        r[0], r[2], r[3], r[7], r[11], r[15] = "2023", uai, name, "Académie Test", track, track
        r[17], r[18], r[46], r[112] = "30", str(200 + k), "25", rate
        rows.append(r)
    _write(tmp_path / "adm.csv", header, rows, "latin-1")
    data = str(tmp_path / "data")
    write_landing(spark, [([str(tmp_path / "adm.csv")], "admissions", 2023)], data)
    for t in ("study_fields", "campaigns"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{data}/{t}.parquet")
    for t in ("institutions", "programmes", "admission_stats", "outcome_stats"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0).write.parquet(f"{data}/{t}.parquet")
    result = load.run_admissions_load(spark, data, [2023], load.Warehouse.at(data), str(tmp_path / "load"))
    final = str(tmp_path / "final")
    for t in WAREHOUSE_TABLES:
        result.warehouse.read(spark, t).write.parquet(f"{final}/{t}.parquet")
    facts = {(r.libelle, float(r.taux_acces) if r.taux_acces is not None else None)
             for r in load.admission_facts_view(spark, result.warehouse, 2023).collect()}
    # The later line of a programme wins; '30,5' is not a plain number, so its rate is NULL.
    assert facts == {("Licence - Droit", 10.0), ("BUT - Informatique", None),
                     ("BUT - Informatique parcours B", 40.0)}
    ranked = admissions.selectivity_ranking(spark, final).collect()
    assert [(r.formation, r.rang_selectivite) for r in ranked] == [
        ("Licence - Droit", 1), ("BUT - Informatique parcours B", 1)]
    kinds = {r.uai: r.type_etab for r in result.warehouse.read(spark, "institutions").collect()}
    assert kinds == {"1000001A": "Université", "1000002B": "IUT"}


def test_wide_files_are_staged_in_full(spark, tmp_path):
    values = [""] * 300
    values[2] = "0751234A"
    (tmp_path / "wide.csv").write_text(";".join(f"c{i}" for i in range(300)) + "\n" + ";".join(values) + "\n")
    tables = land_csv_files(spark, [str(tmp_path / "wide.csv")], "admissions", 2023)
    assert tables["file_headers"].count() == 300
    line = tables["admission_lines"].first()
    assert (line.n_fields, line.uai) == (300, "0751234A")
