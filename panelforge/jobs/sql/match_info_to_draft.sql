-- Person-register and draft-register rows paired by exactly equal display name.
SELECT i.person_id AS info_person_id, d.person_id AS draft_person_id, d.player_name, d.season, d.round_number, d.overall_pick
FROM player_info i JOIN draft_history d ON i.display_first_last = d.player_name
