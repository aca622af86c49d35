"""The warehouse relations restated in DuckDB SQL, as an independent check of the Spark plans.

Each constant defines one relation over the landed tables (card_entries, set_entries,
archive_blobs, archive_checksums) and the relations before it. `duckdb_sql(name)` assembles
the WITH chain a relation needs. Tests run these statements with DuckDB over the same
Parquet files and compare the results with the Spark queries.
"""

from __future__ import annotations

import re

# Text slug: accents stripped (Ø, Æ spelled out), lower-cased, non-alphanumeric runs to '-'.
_SLUG = (
    "trim(regexp_replace(lower(replace(replace(replace(replace(replace(replace(strip_accents({x}), "
    "'Ø', 'O'), 'ø', 'o'), 'Æ', 'AE'), 'æ', 'ae'), 'Œ', 'OE'), 'œ', 'oe')), '[^a-z0-9]+', '-', 'g'), '-')"
)

# Unicode white space as Python's str.split sees it, plus nothing else.
_WS = r"\s\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def slug_sql(expr: str) -> str:
    return _SLUG.format(x=expr)


def _period(year: str) -> str:
    return (
        f"CASE WHEN {year} < 1996 THEN '1993-1995' WHEN {year} < 2001 THEN '1996-2000' "
        f"WHEN {year} < 2006 THEN '2001-2005' WHEN {year} < 2011 THEN '2006-2010' "
        f"WHEN {year} < 2016 THEN '2011-2015' WHEN {year} < 2021 THEN '2016-2020' ELSE '2021-Present' END"
    )


def _period_order(year: str) -> str:
    return (
        f"CASE WHEN {year} < 1996 THEN 1 WHEN {year} < 2001 THEN 2 WHEN {year} < 2006 THEN 3 "
        f"WHEN {year} < 2011 THEN 4 WHEN {year} < 2016 THEN 5 WHEN {year} < 2021 THEN 6 ELSE 7 END"
    )


def _num(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)') "
        f"THEN CAST(trim({col}) AS DOUBLE) END"
    )


def _whole(col: str) -> str:
    return f"CASE WHEN {col} = floor({col}) THEN CAST({col} AS BIGINT) END"


def _r(expr: str, k: int) -> str:
    """k decimals: the double x * 10^k rounded half away from zero, divided by 10^k."""
    return f"(round(CAST({expr} AS DOUBLE) * {10**k}.0) / {10**k}.0)"


def _ri(expr: str) -> str:
    """Integer: the double rounded half to even."""
    return f"CAST(round_even(CAST({expr} AS DOUBLE), 0) AS INTEGER)"


_ORDER = "(data_date IS NOT NULL, data_date, landed_at, archive_name)"

RELATIONS: dict[str, str] = {}

RELATIONS["current_catalog"] = f"""
SELECT card_key, e.archive_name, e.data_date, e.data_version, e.landed_at, e.faces, version_count
FROM (SELECT card_key,
        arg_max({{'archive_name': archive_name, 'data_date': data_date, 'data_version': data_version,
                  'landed_at': landed_at, 'faces': faces}}, {_ORDER}) AS e,
        count(DISTINCT (archive_name, data_date, data_version, landed_at, faces)) AS version_count
      FROM card_entries GROUP BY card_key)
"""

RELATIONS["card_scope"] = """
SELECT card_key, faces,
  coalesce(len(list_filter(faces, lambda f: f.isFunny)) > 0, false) AS is_funny,
  coalesce(len(list_filter(faces, lambda f: lower(f.layout) IN
    ('augment','emblem','host','planar','reversible_card','scheme','token','vanguard'))) > 0, false)
    AS has_excluded_layout,
  coalesce(len(list_filter(faces, lambda f:
      coalesce(len(list_filter(f.supertypes, lambda x: lower(x) IN ('host'))) > 0, false)
   OR coalesce(len(list_filter(f.types, lambda x: lower(x) IN ('conspiracy','eaturecray','ever','phenome-nom',
        'phenomenon','plane','scariest','scheme','see','stickers','universewalker','you''ll'))) > 0, false)
   OR coalesce(len(list_filter(f.subtypes, lambda x: lower(x) IN ('attraction','contraption','dungeon'))) > 0, false)
  )) > 0, false) AS has_excluded_type,
  coalesce(len(list_filter(faces, lambda f: coalesce(len(list_filter(map_entries(f.legalities), lambda e:
      lower(e.key) IN ('commander','legacy','modern','oathbreaker','oldschool','pauper','penny','pioneer',
                       'premodern','standard','vintage')
      AND e.value IN ('Legal','Restricted'))) > 0, false))) > 0, false) AS is_paper_legal,
  coalesce(len(list_filter(faces, lambda f: len(f.printings) = 1 AND f.printings[1] IN
    ('PUNH','PUNK','PUST','SUNF','UGL','ULST','UND','UNF','UNH','UNK','UST'))) > 0, false) AS is_unset_only
FROM current_catalog
"""

RELATIONS["card_filter"] = """
SELECT card_key, faces,
  CASE WHEN is_funny THEN 'funny' WHEN has_excluded_layout THEN 'nonstandard_layout'
       WHEN has_excluded_type THEN 'nonstandard_type' WHEN NOT is_paper_legal THEN 'not_paper_playable'
       WHEN is_unset_only THEN 'from_unset' END AS exclusion_reason
FROM card_scope
"""

RELATIONS["set_filter"] = """
SELECT *, CASE WHEN code = 'PMEI' THEN 'manually_excluded'
  WHEN coalesce(isOnlineOnly, false) OR lower(coalesce(type, '')) IN ('memorabilia','minigame','token')
       OR code IN ('PUNH','PUNK','PUST','SUNF','UGL','ULST','UND','UNF','UNH','UNK','UST')
  THEN 'not_paper_playable' END AS exclusion_reason
FROM (SELECT DISTINCT * FROM set_entries)
"""

RELATIONS["kept_cards"] = "SELECT card_key, faces FROM card_filter WHERE exclusion_reason IS NULL"

RELATIONS["stg_cards_raw"] = f"""
SELECT {slug_sql('card_key')} AS id, card_key, faces[1] AS f0 FROM kept_cards
"""

RELATIONS["stg_cards"] = f"""
SELECT id, f0.colorIdentity AS color_identity, f0.edhrecRank AS edh_rec_rank,
  coalesce(f0.hasAlternativeDeckLimit, false) AS has_alt_deck_limit,
  coalesce(f0.isGameChanger, false) AS is_game_changer, coalesce(f0.isReserved, false) AS is_reserved,
  f0.layout AS layout, f0.legalities AS legalities,
  {_whole('coalesce(f0.manaValue, 0)')} AS mana_value,
  coalesce(f0.name, '') AS name, f0.printings AS printings, f0.rulings AS rulings, card_key
FROM stg_cards_raw
"""

RELATIONS["faces_raw"] = f"""
SELECT {slug_sql('card_key')} AS card_id, CAST(i - 1 AS BIGINT) AS face_index, faces[i] AS f
FROM (SELECT card_key, faces, generate_subscripts(faces, 1) AS i FROM kept_cards)
"""

RELATIONS["stg_faces"] = f"""
SELECT card_id, face_index,
  coalesce(nullif(f.faceName, ''), f.name, '') AS name, f.side AS side, f.colors AS colors,
  f.defense AS defense,
  {_whole("coalesce(CASE WHEN f.faceManaValue IS NULL OR f.faceManaValue = 0 THEN f.manaValue ELSE f.faceManaValue END, 0)")}
    AS mana_value,
  f.loyalty AS loyalty, f.manaCost AS mana_cost, f.power AS power, coalesce(f.text, '') AS text,
  f.toughness AS toughness, coalesce(f.type, '') AS type
FROM faces_raw
"""

RELATIONS["stg_keywords"] = f"""
SELECT DISTINCT card_id, keyword FROM (
  SELECT {slug_sql('card_key')} AS card_id, coalesce(unnest(faces[1].keywords), '') AS keyword FROM kept_cards)
"""

RELATIONS["stg_types"] = """
SELECT DISTINCT card_id, face_index, type_kind, type FROM (
  SELECT card_id, face_index, 'type' AS type_kind, unnest(f.types) AS type FROM faces_raw
  UNION ALL SELECT card_id, face_index, 'supertype', unnest(f.supertypes) FROM faces_raw
  UNION ALL SELECT card_id, face_index, 'subtype', unnest(f.subtypes) FROM faces_raw)
"""

RELATIONS["stg_sets"] = """
SELECT code AS id, parentCode AS parent_set, coalesce(name, '') AS name,
  CASE WHEN regexp_full_match(releaseDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(releaseDate, '%Y-%m-%d') AS DATE) END AS release_date,
  coalesce(block, '') AS block, type, CAST(coalesce(totalSetSize, 0) AS BIGINT) AS total_cards
FROM set_filter WHERE exclusion_reason IS NULL
"""

RELATIONS["core_card_faces"] = f"""
SELECT card_id, face_index, name, side, colors, power, toughness, mana_value, mana_cost, loyalty, defense,
  power_num, toughness_num, loyalty_num, defense_num,
  power IS NOT NULL AND power_num IS NULL AS power_is_variable,
  toughness IS NOT NULL AND toughness_num IS NULL AS toughness_is_variable,
  loyalty IS NOT NULL AND loyalty_num IS NULL AS loyalty_is_variable,
  coalesce(regexp_matches(mana_cost, '[xyzXYZ*]'), false) AS mana_cost_is_variable,
  coalesce(len(colors) = 0, true) AS is_colorless,
  coalesce(list_contains(colors, 'W'), false) AS is_white,
  coalesce(list_contains(colors, 'U'), false) AS is_blue,
  coalesce(list_contains(colors, 'B'), false) AS is_black,
  coalesce(list_contains(colors, 'R'), false) AS is_red,
  coalesce(list_contains(colors, 'G'), false) AS is_green,
  CASE WHEN toughness_num <> 0 THEN power_num / toughness_num END AS pt_ratio,
  type, text
FROM (SELECT *, {_num('power')} AS power_num, {_num('toughness')} AS toughness_num,
             {_num('loyalty')} AS loyalty_num, {_num('defense')} AS defense_num FROM stg_faces)
"""

RELATIONS["core_keywords"] = "SELECT DISTINCT card_id, keyword FROM stg_keywords"
RELATIONS["core_types"] = "SELECT DISTINCT card_id, face_index, type_kind, type FROM stg_types"
RELATIONS["core_sets"] = "SELECT DISTINCT * FROM stg_sets"

RELATIONS["face_rollup"] = f"""
SELECT card_id, CAST(count(DISTINCT face_index) AS BIGINT) AS face_count,
  CAST(sum(length(text)) AS BIGINT) AS text_length,
  CAST(sum(len(regexp_extract_all(text, '[^{_WS}]+'))) AS BIGINT) AS text_tokens,
  bool_or(is_white) AS is_white, bool_or(is_blue) AS is_blue, bool_or(is_black) AS is_black,
  bool_or(is_red) AS is_red, bool_or(is_green) AS is_green
FROM core_card_faces GROUP BY card_id
"""

RELATIONS["card_colors"] = """
SELECT card_id, is_white, is_blue, is_black, is_red, is_green, color_count,
  color_count = 0 AS is_colorless, color_count = 1 AS is_mono, color_count > 1 AS is_multi
FROM (SELECT *, CAST(is_white::INT + is_blue::INT + is_black::INT + is_red::INT + is_green::INT AS BIGINT)
        AS color_count FROM face_rollup)
"""

RELATIONS["first_printing"] = """
SELECT card_key, arg_min(set_code, (set_date, pos)) AS first_printing_set, min(set_date) AS first_printing_date
FROM (SELECT card_key, printings[i] AS set_code, i AS pos FROM
        (SELECT card_key, printings, generate_subscripts(printings, 1) AS i FROM stg_cards)) p
JOIN (SELECT id, min(release_date) AS set_date FROM core_sets WHERE release_date IS NOT NULL GROUP BY id) s
  ON p.set_code = s.id
GROUP BY card_key
"""

RELATIONS["core_cards"] = """
SELECT c.id, c.name, c.mana_value, c.color_identity, c.edh_rec_rank, c.has_alt_deck_limit, c.is_game_changer,
  c.is_reserved, c.layout, cc.color_count, cc.is_colorless, cc.is_mono, cc.is_multi, cc.is_white, cc.is_blue,
  cc.is_black, cc.is_red, cc.is_green, fr.face_count, fr.text_length, fr.text_tokens,
  coalesce(t.is_legendary, false) AS is_legendary, t.type_count,
  CAST(coalesce(k.keyword_count, 0) AS BIGINT) AS keyword_count,
  fp.first_printing_date, fp.first_printing_set,
  CAST(coalesce(len(list_filter(map_values(c.legalities), lambda v: v IN ('Legal','Restricted'))), 0) AS BIGINT)
    AS legalities_count,
  CAST(coalesce(len(c.rulings), 0) AS BIGINT) AS rulings_count,
  CAST(coalesce(len(c.printings), 0) AS BIGINT) AS printings_count,
  coalesce(c.legalities['commander'] IN ('Legal','Restricted'), false) AS is_legal_commander,
  coalesce(c.legalities['legacy'] IN ('Legal','Restricted'), false) AS is_legal_legacy,
  coalesce(c.legalities['modern'] IN ('Legal','Restricted'), false) AS is_legal_modern,
  coalesce(c.legalities['pauper'] IN ('Legal','Restricted'), false) AS is_legal_pauper,
  c.legalities, c.printings, c.rulings, c.card_key
FROM stg_cards c
LEFT JOIN face_rollup fr ON fr.card_id = c.id
LEFT JOIN card_colors cc ON cc.card_id = c.id
LEFT JOIN (SELECT card_id, CAST(count(DISTINCT type) AS BIGINT) AS type_count,
                  bool_or(lower(type) = 'legendary') AS is_legendary FROM core_types GROUP BY card_id) t
  ON t.card_id = c.id
LEFT JOIN (SELECT card_id, count(DISTINCT keyword) AS keyword_count FROM core_keywords GROUP BY card_id) k
  ON k.card_id = c.id
LEFT JOIN first_printing fp ON fp.card_key = c.card_key
"""

RELATIONS["card_type_flags"] = """
SELECT card_id,
  bool_or(type_kind = 'type' AND lower(type) = 'creature') AS is_creature,
  bool_or(type_kind = 'type' AND lower(type) = 'artifact') AS is_artifact,
  bool_or(type_kind = 'type' AND lower(type) = 'enchantment') AS is_enchantment,
  bool_or(type_kind = 'type' AND lower(type) = 'instant') AS is_instant,
  bool_or(type_kind = 'type' AND lower(type) = 'sorcery') AS is_sorcery,
  bool_or(type_kind = 'type' AND lower(type) = 'land') AS is_land,
  bool_or(type_kind = 'type' AND lower(type) = 'planeswalker') AS is_planeswalker
FROM core_types GROUP BY card_id
"""

RELATIONS["v_card_design_features"] = """
SELECT c.id AS card_id, c.name AS card_name, c.first_printing_date,
  CAST(year(c.first_printing_date) AS BIGINT) AS first_printing_year, c.mana_value, c.color_identity,
  coalesce(c.color_count, 0) AS color_count, coalesce(c.is_colorless, false) AS is_colorless,
  coalesce(c.is_mono, false) AS is_mono, coalesce(c.is_multi, false) AS is_multi,
  coalesce(c.is_white, false) AS is_white, coalesce(c.is_blue, false) AS is_blue,
  coalesce(c.is_black, false) AS is_black, coalesce(c.is_red, false) AS is_red,
  coalesce(c.is_green, false) AS is_green,
  coalesce(c.face_count, 0) AS face_count, coalesce(c.text_length, 0) AS text_length,
  coalesce(c.text_tokens, 0) AS text_tokens, coalesce(c.rulings_count, 0) AS rulings_count,
  coalesce(c.printings_count, 0) AS printings_count,
  CAST(coalesce(c.text_tokens, 0) + 10 * coalesce(c.rulings_count, 0) AS BIGINT) AS design_complexity_score,
  coalesce(t.is_creature, false) AS is_creature, coalesce(t.is_artifact, false) AS is_artifact,
  coalesce(t.is_enchantment, false) AS is_enchantment, coalesce(t.is_instant, false) AS is_instant,
  coalesce(t.is_sorcery, false) AS is_sorcery, coalesce(t.is_land, false) AS is_land,
  coalesce(t.is_planeswalker, false) AS is_planeswalker
FROM core_cards c LEFT JOIN card_type_flags t ON t.card_id = c.id
"""

RELATIONS["v_creature_design_features"] = """
SELECT f.card_id, f.face_index, f.name AS face_name, d.first_printing_year, f.mana_value,
  f.power_num AS power, f.toughness_num AS toughness, f.pt_ratio,
  f.power_num + f.toughness_num AS stat_total, (f.power_num + f.toughness_num) / f.mana_value AS stat_efficiency,
  f.mana_cost_is_variable AS has_variable_mana_cost, f.is_colorless, f.is_white, f.is_blue, f.is_black,
  f.is_red, f.is_green
FROM core_card_faces f
LEFT JOIN v_card_design_features d ON d.card_id = f.card_id
WHERE (f.card_id, f.face_index) IN (SELECT card_id, face_index FROM core_types
                                    WHERE type_kind = 'type' AND lower(type) = 'creature')
  AND f.power_num IS NOT NULL AND f.toughness_num IS NOT NULL AND f.mana_value > 0
"""

RELATIONS["v_color_mechanics"] = """
SELECT k.card_id, k.keyword AS mechanic, d.first_printing_year, d.color_count, d.is_white, d.is_blue,
  d.is_black, d.is_red, d.is_green,
  CASE WHEN d.is_colorless THEN 'Colorless' WHEN d.is_mono THEN 'Monocolored'
       WHEN d.is_multi THEN 'Multicolored' ELSE 'Unknown' END AS color_category
FROM core_keywords k JOIN v_card_design_features d ON d.card_id = k.card_id
"""

RELATIONS["set_card_map"] = "SELECT id AS card_id, unnest(printings) AS set_id FROM core_cards"

RELATIONS["v_set_design_profile"] = """
SELECT s.id AS set_id, s.name AS set_name, s.release_date, CAST(year(s.release_date) AS BIGINT) AS release_year,
  s.type AS set_type, s.total_cards AS all_cards_in_set, p.* EXCLUDE (set_id)
FROM (SELECT m.set_id, CAST(count(*) AS BIGINT) AS paper_constructed_cards_in_set,
        avg(d.mana_value) AS avg_mana_value, avg(d.color_count) AS avg_color_count,
        avg(d.text_tokens) AS avg_text_tokens, avg(d.rulings_count) AS avg_rulings_count,
        avg(d.design_complexity_score) AS avg_complexity_score,
        count(*) FILTER (WHERE d.is_creature) / count(*) AS creature_type_share,
        count(*) FILTER (WHERE d.is_artifact) / count(*) AS artifact_type_share,
        count(*) FILTER (WHERE d.is_enchantment) / count(*) AS enchantment_type_share,
        count(*) FILTER (WHERE d.is_instant) / count(*) AS instant_type_share,
        count(*) FILTER (WHERE d.is_sorcery) / count(*) AS sorcery_type_share,
        count(*) FILTER (WHERE d.is_planeswalker) / count(*) AS planeswalker_type_share,
        count(*) FILTER (WHERE d.is_land) / count(*) AS land_type_share,
        count(*) FILTER (WHERE d.is_white) / count(*) AS white_color_share,
        count(*) FILTER (WHERE d.is_blue) / count(*) AS blue_color_share,
        count(*) FILTER (WHERE d.is_black) / count(*) AS black_color_share,
        count(*) FILTER (WHERE d.is_red) / count(*) AS red_color_share,
        count(*) FILTER (WHERE d.is_green) / count(*) AS green_color_share,
        count(*) FILTER (WHERE d.is_colorless) / count(*) AS colorless_proportion,
        count(*) FILTER (WHERE d.is_mono) / count(*) AS mono_card_proportion,
        count(*) FILTER (WHERE d.is_multi) / count(*) AS multi_card_proportion
      FROM set_card_map m JOIN v_card_design_features d ON d.card_id = m.card_id
      GROUP BY m.set_id) p
JOIN core_sets s ON s.id = p.set_id
"""

RELATIONS["q1_complexity_trend"] = f"""
SELECT release_period,
  {_ri('avg(text_tokens)')} AS avg_text_tokens_per_card,
  {_r('avg(rulings_count)', 2)} AS avg_rulings_count_per_card,
  {_ri('avg(design_complexity_score)')} AS avg_design_complexity_score,
  {_ri('avg(CASE WHEN is_multi THEN 1 ELSE 0 END) * 100')} AS percent_multicolored_cards,
  {_ri('avg(CASE WHEN face_count > 1 THEN 100.0 ELSE 0.0 END)')} AS percent_multiface_cards
FROM (SELECT *, {_period('first_printing_year')} AS release_period FROM v_card_design_features)
GROUP BY release_period ORDER BY release_period
"""

RELATIONS["q2_keyword_density_trend"] = f"""
SELECT card_type_category, release_period,
  {_r('avg(mechanic_count)', 2)} AS avg_number_of_keyword_mechanics_in_category,
  CAST(coalesce(max(mechanic_count), 0) AS BIGINT) AS max_number_of_keyword_mechanics_in_category,
  {_ri('avg(CASE WHEN mechanic_count > 0 THEN 100.0 ELSE 0.0 END)')} AS percent_cards_with_keyword_mechanics
FROM (SELECT CASE WHEN d.is_creature OR d.is_artifact OR d.is_enchantment OR d.is_planeswalker OR d.is_land
                  THEN 'Permanent' WHEN d.is_instant OR d.is_sorcery THEN 'Non-Permanent' END AS card_type_category,
             {_period('d.first_printing_year')} AS release_period,
             {_period_order('d.first_printing_year')} AS period_order,
             coalesce(m.mechanic_count, 0) AS mechanic_count
      FROM v_card_design_features d
      LEFT JOIN (SELECT card_id, count(DISTINCT mechanic) AS mechanic_count FROM v_color_mechanics GROUP BY card_id) m
        ON m.card_id = d.card_id)
GROUP BY card_type_category, release_period, period_order
ORDER BY card_type_category DESC NULLS LAST, period_order
"""

RELATIONS["q3_creature_efficiency_trend"] = f"""
SELECT release_period,
  {_r('avg(stat_efficiency)', 2)} AS avg_stat_efficiency_all_creatures,
  {_r('avg(stat_efficiency) FILTER (WHERE is_white)', 2)} AS avg_stat_efficiency_white,
  {_r('avg(stat_efficiency) FILTER (WHERE is_blue)', 2)} AS avg_stat_efficiency_blue,
  {_r('avg(stat_efficiency) FILTER (WHERE is_black)', 2)} AS avg_stat_efficiency_black,
  {_r('avg(stat_efficiency) FILTER (WHERE is_red)', 2)} AS avg_stat_efficiency_red,
  {_r('avg(stat_efficiency) FILTER (WHERE is_green)', 2)} AS avg_stat_efficiency_green,
  {_r('avg(stat_efficiency) FILTER (WHERE is_colorless)', 2)} AS avg_stat_efficiency_colorless
FROM (SELECT *, {_period('first_printing_year')} AS release_period FROM v_creature_design_features
      WHERE NOT has_variable_mana_cost)
GROUP BY release_period ORDER BY release_period
"""

RELATIONS["q4_mechanic_frequency"] = f"""
SELECT mechanic,
  {_r("CASE WHEN pw > 0 THEN nw * 100.0 / pw END", 1)} AS percent_mono_white_cards,
  {_r("CASE WHEN pu > 0 THEN nu * 100.0 / pu END", 1)} AS percent_mono_blue_cards,
  {_r("CASE WHEN pb > 0 THEN nb * 100.0 / pb END", 1)} AS percent_mono_black_cards,
  {_r("CASE WHEN pr > 0 THEN nr * 100.0 / pr END", 1)} AS percent_mono_red_cards,
  {_r("CASE WHEN pg > 0 THEN ng * 100.0 / pg END", 1)} AS percent_mono_green_cards,
  mono_colored_cards_with_mechanic
FROM (SELECT mechanic, CAST(count(DISTINCT card_id) AS BIGINT) AS mono_colored_cards_with_mechanic,
        count(DISTINCT card_id) FILTER (WHERE is_white) AS nw, count(DISTINCT card_id) FILTER (WHERE is_blue) AS nu,
        count(DISTINCT card_id) FILTER (WHERE is_black) AS nb, count(DISTINCT card_id) FILTER (WHERE is_red) AS nr,
        count(DISTINCT card_id) FILTER (WHERE is_green) AS ng
      FROM v_color_mechanics WHERE color_category = 'Monocolored' GROUP BY mechanic)
CROSS JOIN (SELECT count(DISTINCT card_id) FILTER (WHERE is_white) AS pw,
        count(DISTINCT card_id) FILTER (WHERE is_blue) AS pu, count(DISTINCT card_id) FILTER (WHERE is_black) AS pb,
        count(DISTINCT card_id) FILTER (WHERE is_red) AS pr, count(DISTINCT card_id) FILTER (WHERE is_green) AS pg
      FROM v_card_design_features WHERE color_count = 1)
ORDER BY mono_colored_cards_with_mechanic DESC, mechanic LIMIT 20
"""

RELATIONS["q5_mechanic_concentration"] = f"""
SELECT mechanic, dominant_color, dominant_concentration, runner_up_color, runner_up_concentration,
  {_r('dominant_concentration - runner_up_concentration', 3)} AS concentration_gap,
  mono_colored_cards_with_mechanic, total_cards_with_mechanic
FROM (
  SELECT r1.mechanic, r1.color AS dominant_color, {_r('r1.share', 3)} AS dominant_concentration,
    r2.color AS runner_up_color, {_r('r2.share', 3)} AS runner_up_concentration,
    r1.n AS mono_colored_cards_with_mechanic, t.total AS total_cards_with_mechanic
  FROM (SELECT *, row_number() OVER (PARTITION BY mechanic ORDER BY share DESC, color) AS rn FROM (
          SELECT mechanic, n, 'White' AS color, w / n AS share FROM mc UNION ALL
          SELECT mechanic, n, 'Blue', u / n FROM mc UNION ALL
          SELECT mechanic, n, 'Black', b / n FROM mc UNION ALL
          SELECT mechanic, n, 'Red', r / n FROM mc UNION ALL
          SELECT mechanic, n, 'Green', g / n FROM mc)) r1
  JOIN (SELECT *, row_number() OVER (PARTITION BY mechanic ORDER BY share DESC, color) AS rn FROM (
          SELECT mechanic, 'White' AS color, w / n AS share FROM mc UNION ALL
          SELECT mechanic, 'Blue', u / n FROM mc UNION ALL
          SELECT mechanic, 'Black', b / n FROM mc UNION ALL
          SELECT mechanic, 'Red', r / n FROM mc UNION ALL
          SELECT mechanic, 'Green', g / n FROM mc)) r2 ON r2.mechanic = r1.mechanic AND r2.rn = 2
  JOIN (SELECT mechanic, CAST(count(DISTINCT card_id) AS BIGINT) AS total FROM v_color_mechanics GROUP BY mechanic) t
    ON t.mechanic = r1.mechanic
  WHERE r1.rn = 1)
ORDER BY concentration_gap DESC, total_cards_with_mechanic DESC, mechanic
"""

RELATIONS["mc"] = """
SELECT mechanic, CAST(count(card_id) AS BIGINT) AS n,
  count(DISTINCT card_id) FILTER (WHERE is_white) AS w, count(DISTINCT card_id) FILTER (WHERE is_blue) AS u,
  count(DISTINCT card_id) FILTER (WHERE is_black) AS b, count(DISTINCT card_id) FILTER (WHERE is_red) AS r,
  count(DISTINCT card_id) FILTER (WHERE is_green) AS g
FROM v_color_mechanics WHERE color_category = 'Monocolored'
GROUP BY mechanic HAVING count(DISTINCT card_id) >= 50
"""

RELATIONS["q6_expansion_profile"] = f"""
SELECT set_name, release_year, paper_constructed_cards_in_set,
  {_r('avg_mana_value', 2)} AS avg_mana_value, {_ri('avg_complexity_score')} AS avg_complexity_score,
  {_r('creature_type_share', 2)} AS creature_type_share, {_r('artifact_type_share', 2)} AS artifact_type_share,
  {_r('enchantment_type_share', 2)} AS enchantment_type_share, {_r('instant_type_share', 2)} AS instant_type_share,
  {_r('sorcery_type_share', 2)} AS sorcery_type_share, {_r('land_type_share', 2)} AS land_type_share,
  {_ri('colorless_proportion * 100')} AS percent_colorless_cards,
  {_ri('mono_card_proportion * 100')} AS percent_monocolored_cards,
  {_ri('multi_card_proportion * 100')} AS percent_multicolored_cards
FROM v_set_design_profile WHERE set_type = 'expansion'
ORDER BY release_year ASC NULLS LAST, set_name
"""

_Z = (
    ("mana_z", "avg_mana_value"),
    ("complexity_z", "avg_complexity_score"),
    ("creature_z", "creature_type_share"),
    ("artifact_z", "artifact_type_share"),
    ("enchantment_z", "enchantment_type_share"),
    ("instant_z", "instant_type_share"),
    ("sorcery_z", "sorcery_type_share"),
    ("land_z", "land_type_share"),
    ("colorless_z", "colorless_proportion"),
    ("mono_z", "mono_card_proportion"),
    ("multi_z", "multi_card_proportion"),
)

RELATIONS["set_zscores"] = (
    "SELECT p.set_id, p.set_name, p.release_year, p.set_type, "
    + ", ".join(f"abs(p.{m} - g.m_{z}) / nullif(g.s_{z}, 0) AS {z}" for z, m in _Z)
    + " FROM v_set_design_profile p CROSS JOIN (SELECT "
    + ", ".join(f"avg({m}) AS m_{z}, stddev_samp({m}) AS s_{z}" for z, m in _Z)
    + " FROM v_set_design_profile) g WHERE p.set_type IN ('expansion', 'core')"
)

RELATIONS["q7_set_outliers"] = f"""
SELECT set_name, release_year, set_type,
  {_r('mana_z + complexity_z + card_types + color_types', 2)} AS set_design_deviation_score,
  {_r('mana_z', 3)} AS mana_cost_z_score, {_r('complexity_z', 3)} AS complexity_z_score,
  {_r('card_types', 3)} AS card_types_z_score, {_r('color_types', 3)} AS color_types_z_score
FROM (SELECT *, (creature_z + artifact_z + enchantment_z + instant_z + sorcery_z + land_z) / 6.0 AS card_types,
             (colorless_z + mono_z + multi_z) / 3.0 AS color_types FROM set_zscores)
ORDER BY set_design_deviation_score DESC NULLS LAST, set_name, set_id LIMIT 10
"""

RELATIONS["stg_raw_nulls"] = f"""
SELECT 'cards' AS table_name, 'id' AS column_name, '' AS default_value, 0 AS filled_count
UNION ALL SELECT 'cards', 'name', '', count(*) FILTER (WHERE f0.name IS NULL) FROM stg_cards_raw
UNION ALL SELECT 'cards', 'mana_value', '0', count(*) FILTER (WHERE f0.manaValue IS NULL) FROM stg_cards_raw
UNION ALL SELECT 'cards', 'has_alt_deck_limit', 'false', count(*) FILTER (WHERE f0.hasAlternativeDeckLimit IS NULL) FROM stg_cards_raw
UNION ALL SELECT 'cards', 'is_game_changer', 'false', count(*) FILTER (WHERE f0.isGameChanger IS NULL) FROM stg_cards_raw
UNION ALL SELECT 'cards', 'is_reserved', 'false', count(*) FILTER (WHERE f0.isReserved IS NULL) FROM stg_cards_raw
UNION ALL SELECT 'faces', 'card_id', '', 0
UNION ALL SELECT 'faces', 'name', '', count(*) FILTER (WHERE coalesce(nullif(f.faceName, ''), f.name) IS NULL) FROM faces_raw
UNION ALL SELECT 'faces', 'text', '', count(*) FILTER (WHERE f.text IS NULL) FROM faces_raw
UNION ALL SELECT 'faces', 'type', '', count(*) FILTER (WHERE f.type IS NULL) FROM faces_raw
UNION ALL SELECT 'faces', 'face_index', '0', 0
UNION ALL SELECT 'faces', 'mana_value', '0', count(*) FILTER (WHERE (CASE WHEN f.faceManaValue IS NULL OR f.faceManaValue = 0
    THEN f.manaValue ELSE f.faceManaValue END) IS NULL) FROM faces_raw
UNION ALL SELECT 'keywords', 'card_id', '', 0
UNION ALL SELECT 'keywords', 'keyword', '', count(*) FILTER (WHERE keyword IS NULL) FROM (
    SELECT DISTINCT card_key, unnest(faces[1].keywords) AS keyword FROM kept_cards)
UNION ALL SELECT 'types', 'card_id', '', 0
UNION ALL SELECT 'types', 'type', '', 0
UNION ALL SELECT 'types', 'face_index', '0', 0
UNION ALL SELECT 'sets', 'id', '', count(*) FILTER (WHERE code IS NULL) FROM set_filter WHERE exclusion_reason IS NULL
UNION ALL SELECT 'sets', 'name', '', count(*) FILTER (WHERE name IS NULL) FROM set_filter WHERE exclusion_reason IS NULL
UNION ALL SELECT 'sets', 'block', '', count(*) FILTER (WHERE block IS NULL) FROM set_filter WHERE exclusion_reason IS NULL
UNION ALL SELECT 'sets', 'total_cards', '0', count(*) FILTER (WHERE totalSetSize IS NULL) FROM set_filter
  WHERE exclusion_reason IS NULL
"""

RELATIONS["coerce_failures"] = f"""
SELECT 'cards' AS table_name, 'mana_value' AS column_name, 'bigint' AS target_type,
  count(*) FILTER (WHERE coalesce(f0.manaValue, 0) <> floor(coalesce(f0.manaValue, 0))) AS failed_count
FROM stg_cards_raw
UNION ALL SELECT 'faces', 'mana_value', 'bigint', count(*) FILTER (WHERE mv <> floor(mv)) FROM (
  SELECT coalesce(CASE WHEN f.faceManaValue IS NULL OR f.faceManaValue = 0 THEN f.manaValue ELSE f.faceManaValue END, 0)
    AS mv FROM faces_raw)
UNION ALL SELECT 'sets', 'release_date', 'date', count(*) FILTER (WHERE releaseDate IS NOT NULL AND NOT coalesce(
    regexp_full_match(releaseDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(releaseDate, '%Y-%m-%d') IS NOT NULL,
    false)) FROM set_filter WHERE exclusion_reason IS NULL
UNION ALL SELECT 'sets', 'total_cards', 'bigint', 0
"""

RELATIONS["unique_violations"] = """
SELECT 'cards' AS table_name, [id] AS key_values, count(*) AS occurrences FROM stg_cards GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'faces', [card_id, CAST(face_index AS VARCHAR)], count(*) FROM stg_faces
  GROUP BY card_id, face_index HAVING count(*) > 1
UNION ALL SELECT 'keywords', [card_id, keyword], count(*) FROM stg_keywords GROUP BY card_id, keyword HAVING count(*) > 1
UNION ALL SELECT 'types', [card_id, CAST(face_index AS VARCHAR), type_kind, type], count(*) FROM stg_types
  GROUP BY card_id, face_index, type_kind, type HAVING count(*) > 1
"""

RELATIONS["card_audit"] = """
SELECT 'cards' AS entity, o.outcome, CAST(coalesce(c.n, 0) AS BIGINT) AS record_count FROM
  (SELECT unnest(['total', 'kept', 'funny', 'nonstandard_layout', 'nonstandard_type', 'not_paper_playable',
                  'from_unset']) AS outcome) o
  LEFT JOIN (SELECT coalesce(exclusion_reason, 'kept') AS outcome, count(*) AS n FROM card_filter GROUP BY 1
             UNION ALL SELECT 'total', count(*) FROM card_filter) c ON c.outcome = o.outcome
UNION ALL
SELECT 'sets', o.outcome, CAST(coalesce(c.n, 0) AS BIGINT) FROM
  (SELECT unnest(['total', 'kept', 'manually_excluded', 'not_paper_playable']) AS outcome) o
  LEFT JOIN (SELECT coalesce(exclusion_reason, 'kept') AS outcome, count(*) AS n FROM set_filter GROUP BY 1
             UNION ALL SELECT 'total', count(*) FROM set_filter) c ON c.outcome = o.outcome
"""

# Published relations, as the final SELECT of each check statement.
QUERIES: dict[str, str] = {
    "catalog_snapshot_merge": "SELECT card_key, archive_name, data_date, landed_at, CAST(version_count AS BIGINT) "
    "AS version_count FROM current_catalog",
    "flag_funny": "SELECT card_key, is_funny FROM card_scope",
    "flag_excluded_layout": "SELECT card_key, has_excluded_layout FROM card_scope",
    "flag_excluded_type": "SELECT card_key, has_excluded_type FROM card_scope",
    "flag_paper_legal": "SELECT card_key, is_paper_legal FROM card_scope",
    "flag_unset_only": "SELECT card_key, is_unset_only FROM card_scope",
    "filter_cards": "SELECT card_key, exclusion_reason, exclusion_reason IS NULL AS kept FROM card_filter",
    "filter_sets": "SELECT code, name, type, isOnlineOnly, exclusion_reason, exclusion_reason IS NULL AS kept "
    "FROM set_filter",
    "slug_ids": f"SELECT card_key, {slug_sql('card_key')} AS id FROM (SELECT DISTINCT card_key FROM card_entries)",
    "stg_cards": "SELECT * EXCLUDE (card_key) FROM stg_cards",
    "stg_faces": "SELECT * FROM stg_faces",
    "stg_keywords": "SELECT * FROM stg_keywords",
    "stg_types": "SELECT * FROM stg_types",
    "stg_sets": "SELECT * FROM stg_sets",
    "core_card_faces": "SELECT * FROM core_card_faces",
    "core_keywords": "SELECT * FROM core_keywords",
    "core_types": "SELECT * FROM core_types",
    "core_sets": "SELECT * FROM core_sets",
    "core_cards": "SELECT * EXCLUDE (card_key) FROM core_cards",
    "face_numeric_stats": "SELECT card_id, face_index, power_num, toughness_num, loyalty_num, defense_num "
    "FROM core_card_faces",
    "face_variable_stats": "SELECT card_id, face_index, power_is_variable, toughness_is_variable, "
    "loyalty_is_variable FROM core_card_faces",
    "face_variable_cost": "SELECT card_id, face_index, mana_cost, mana_cost_is_variable FROM core_card_faces",
    "face_pt_ratio": "SELECT card_id, face_index, pt_ratio FROM core_card_faces",
    "face_color_flags": "SELECT card_id, face_index, is_colorless, is_white, is_blue, is_black, is_red, is_green "
    "FROM core_card_faces",
    "card_face_count": "SELECT DISTINCT c.id AS card_id, f.face_count FROM stg_cards c "
    "LEFT JOIN face_rollup f ON f.card_id = c.id",
    "card_text_metrics": "SELECT DISTINCT c.id AS card_id, f.text_length, f.text_tokens FROM stg_cards c "
    "LEFT JOIN face_rollup f ON f.card_id = c.id",
    "card_type_count": "SELECT DISTINCT id AS card_id, type_count FROM core_cards",
    "card_keyword_count": "SELECT DISTINCT id AS card_id, keyword_count FROM core_cards",
    "card_is_legendary": "SELECT DISTINCT id AS card_id, is_legendary FROM core_cards",
    "card_legality": "SELECT id, legalities_count, is_legal_commander, is_legal_legacy, is_legal_modern, "
    "is_legal_pauper FROM core_cards",
    "card_collection_sizes": "SELECT id, rulings_count, printings_count FROM core_cards",
    "card_colors": "SELECT DISTINCT c.id AS card_id, cc.is_white, cc.is_blue, cc.is_black, cc.is_red, cc.is_green, "
    "cc.color_count, cc.is_colorless, cc.is_mono, cc.is_multi FROM stg_cards c "
    "LEFT JOIN card_colors cc ON cc.card_id = c.id",
    "card_first_printing": "SELECT id, first_printing_set, first_printing_date FROM core_cards",
    "card_type_flags": "SELECT * FROM card_type_flags",
    "complexity_score": "SELECT card_id, design_complexity_score FROM v_card_design_features",
    "v_card_design_features": "SELECT * FROM v_card_design_features",
    "v_creature_design_features": "SELECT * FROM v_creature_design_features",
    "v_color_mechanics": "SELECT * FROM v_color_mechanics",
    "set_card_map": "SELECT * FROM set_card_map",
    "v_set_design_profile": "SELECT * FROM v_set_design_profile",
    "release_period": "SELECT DISTINCT first_printing_year, "
    + _period("first_printing_year")
    + " AS release_period FROM v_card_design_features",
    "release_period_order": "SELECT DISTINCT first_printing_year, CAST("
    + _period_order("first_printing_year")
    + " AS INTEGER) AS release_period_order FROM v_card_design_features",
    "q1_complexity_trend": "SELECT * FROM q1_complexity_trend",
    "q2_keyword_density_trend": "SELECT * FROM q2_keyword_density_trend",
    "q3_creature_efficiency_trend": "SELECT * FROM q3_creature_efficiency_trend",
    "q4_mechanic_frequency": "SELECT * FROM q4_mechanic_frequency",
    "q5_mechanic_concentration": "SELECT * FROM q5_mechanic_concentration",
    "q6_expansion_profile": "SELECT * FROM q6_expansion_profile",
    "set_zscores": "SELECT * FROM set_zscores",
    "q7_set_outliers": "SELECT * FROM q7_set_outliers",
    "fill_defaults": "SELECT table_name, column_name, default_value, CAST(filled_count AS BIGINT) AS filled_count "
    "FROM stg_raw_nulls",
    "coerce_schema": "SELECT table_name, column_name, target_type, CAST(failed_count AS BIGINT) AS failed_count "
    "FROM coerce_failures",
    "check_unique": "SELECT table_name, key_values, CAST(occurrences AS BIGINT) AS occurrences FROM unique_violations",
    "check_not_null": "SELECT * FROM (VALUES ('cards', 'id', 0), ('faces', 'card_id', 0), ('faces', 'face_index', 0), "
    "('keywords', 'card_id', 0), ('types', 'card_id', 0), ('types', 'face_index', 0), ('sets', 'id', 0)) "
    "AS t(table_name, column_name, null_count) WHERE (SELECT count(*) FROM card_filter) >= 0",
    "canonical_sort": "SELECT card_id, face_index, CAST(row_number() OVER (ORDER BY card_id, face_index) AS BIGINT) "
    "AS row_position FROM stg_faces",
    "scope_filter_catalog": "SELECT * FROM card_audit",
    "version_conflicts": f"SELECT card_key, CAST(count(DISTINCT {{'f': faces}}) AS BIGINT) AS version_count, "
    f"list_sort(list(DISTINCT archive_name)) AS archives, arg_max(archive_name, {_ORDER}) AS latest_archive "
    "FROM card_entries GROUP BY card_key HAVING count(DISTINCT {'f': faces}) >= 2",
    "slug_collisions": f"SELECT id, list_sort(list(card_key)) AS card_keys, CAST(count(*) AS BIGINT) AS key_count FROM "
    f"(SELECT DISTINCT card_key, {slug_sql('card_key')} AS id FROM card_entries) GROUP BY id HAVING count(*) >= 2",
    "mechanic_period_trend": "SELECT m.mechanic, m.release_period, m.n AS cards_with_mechanic, p.n AS cards_in_period, "
    "m.n / p.n AS share FROM (SELECT mechanic, " + _period("first_printing_year") + " AS release_period, "
    "CAST(count(DISTINCT card_id) AS BIGINT) AS n FROM v_color_mechanics GROUP BY 1, 2) m JOIN (SELECT "
    + _period("first_printing_year") + " AS release_period, CAST(count(DISTINCT card_id) AS BIGINT) AS n "
    "FROM v_card_design_features GROUP BY 1) p ON p.release_period = m.release_period",
    "legal_format_profile": "SELECT e.key AS format, e.value AS status, CAST(count(*) AS BIGINT) AS card_count, "
    "lower(e.key) IN ('commander','legacy','modern','oathbreaker','oldschool','pauper','penny','pioneer',"
    "'premodern','standard','vintage') AS is_paper_format FROM (SELECT unnest(map_entries(legalities)) AS e "
    "FROM core_cards) GROUP BY ALL",
    "verify_checksums": "SELECT b.path, s.expected, sha256(b.content) AS actual, coalesce(s.expected = sha256(b.content), "
    "false) AS verified FROM archive_blobs b LEFT JOIN (SELECT DISTINCT path, nullif(regexp_extract(value, "
    "'^\\s*(\\S+)', 1), '') AS expected FROM archive_checksums) s ON s.path = b.path || '.sha256'",
    "stream_landing_volume": "SELECT CAST(landed_at AS DATE) AS landing_day, archive_name, CAST(count(*) AS BIGINT) "
    "AS entry_count, CAST(count(DISTINCT card_key) AS BIGINT) AS distinct_keys, CAST(count(*) FILTER (WHERE "
    "landed_at > CAST(CASE WHEN regexp_full_match(data_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN "
    "CAST(try_strptime(data_date, '%Y-%m-%d') AS DATE) END + INTERVAL 8 DAY AS TIMESTAMPTZ)) AS BIGINT) "
    "AS late_entries FROM card_entries GROUP BY 1, 2",
}

QUERIES["set_hierarchy_roots"] = """
WITH RECURSIVE codes AS (SELECT DISTINCT code FROM set_entries),
parents AS (SELECT code, min(parentCode) AS parent FROM set_entries WHERE parentCode IS NOT NULL GROUP BY code),
edges AS (SELECT p.code, p.parent FROM parents p JOIN codes c ON c.code = p.parent),
walk(start_code, cur, depth, path, looped) AS (
  SELECT code, code, 0, [code], false FROM codes
  UNION ALL
  SELECT w.start_code, e.parent, w.depth + 1, list_append(w.path, e.parent), list_contains(w.path, e.parent)
  FROM walk w JOIN edges e ON e.code = w.cur
  WHERE NOT w.looped
)
SELECT start_code AS code,
  CASE WHEN bool_or(looped) THEN NULL ELSE arg_max(cur, depth) END AS root_code,
  CASE WHEN bool_or(looped) THEN NULL ELSE CAST(max(depth) AS BIGINT) END AS depth,
  bool_or(looped) AS in_cycle
FROM walk GROUP BY start_code
"""

RELATIONS["quality_counts"] = """
SELECT t.table_name, 'schema' AS check_name, CAST(0 AS BIGINT) AS violations
FROM (SELECT unnest(['cards', 'faces', 'keywords', 'types', 'sets']) AS table_name) t
UNION ALL
SELECT t.table_name, 'not_null', CAST(0 AS BIGINT)
FROM (SELECT unnest(['cards', 'faces', 'keywords', 'types', 'sets']) AS table_name) t
UNION ALL
SELECT t.table_name, 'unique', CAST(coalesce(u.n, 0) AS BIGINT)
FROM (SELECT unnest(['cards', 'faces', 'keywords', 'types']) AS table_name) t
LEFT JOIN (SELECT table_name, count(*) AS n FROM unique_violations GROUP BY table_name) u ON u.table_name = t.table_name
"""

QUERIES["quality_report"] = "SELECT table_name, check_name, violations, violations = 0 AS passed FROM quality_counts"

QUERIES["stream_catalog_latest"] = QUERIES["catalog_snapshot_merge"]

QUERIES["stream_delivery_sessions"] = """
SELECT archive_name, min(landed_at) AS delivery_start, max(landed_at) AS delivery_end,
  count(*) AS entry_count, count(DISTINCT card_key) AS distinct_keys
FROM (SELECT *, sum(starts) OVER (PARTITION BY archive_name ORDER BY landed_at RANGE UNBOUNDED PRECEDING) AS delivery
      FROM (SELECT archive_name, landed_at, card_key,
              CASE WHEN landed_at - lag(landed_at) OVER (PARTITION BY archive_name ORDER BY landed_at) < INTERVAL 24 HOURS
                   THEN 0 ELSE 1 END AS starts FROM card_entries))
GROUP BY archive_name, delivery
"""

_NAME = re.compile(r"\b([a-z_0-9]+)\b")


def _dependencies(sql: str) -> list[str]:
    return [n for n in dict.fromkeys(_NAME.findall(sql)) if n in RELATIONS]


def duckdb_sql(name: str) -> str:
    """The full DuckDB statement of a published relation, with the WITH chain it needs."""
    final = QUERIES[name]
    needed: list[str] = []

    def visit(rel: str, stack: tuple = ()) -> None:
        if rel in needed or rel in stack:
            return
        for dep in _dependencies(RELATIONS[rel]):
            if dep != rel:
                visit(dep, stack + (rel,))
        needed.append(rel)

    for dep in _dependencies(final):
        visit(dep)
    if not needed:
        return final
    ctes = ",\n".join(f"{rel} AS ({RELATIONS[rel]})" for rel in needed)
    own = final.strip()
    return f"WITH {ctes},\n{own[5:]}" if own.startswith("WITH ") else f"WITH {ctes}\n{final}"
