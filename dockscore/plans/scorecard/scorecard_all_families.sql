-- uses: scored_items=active_items, scorecard_full
SELECT family, scorecard_full.* FROM scorecard_full JOIN scored_items USING (item_id)
