-- Distinct edges whose both ends are live catalog assets, with urns.
SELECT DISTINCT e.src_id, e.dst_id, s.urn AS src_urn, d.urn AS dst_urn
FROM lineage_edges e
JOIN catalog_assets s ON s.asset_id = e.src_id AND NOT s.is_deleted
JOIN catalog_assets d ON d.asset_id = e.dst_id AND NOT d.is_deleted
