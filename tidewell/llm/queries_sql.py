"""DuckDB reference SQL for the queries in ``queries.py`` that need no trained model or tokenizer."""

EXACT_COPY_GROUPS = """
    select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
           doc_id = max(doc_id) over copies as kept, sha256(coalesce(text, '')) as text_sha256
    from documents
    window copies as (partition by coalesce(text, ''))
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_COPY_COMPONENTS = rf"""
    with recursive
    worded as (select doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') as words from documents),
    placed as (select doc_id, len(words) as total, unnest(words) as word, generate_subscripts(words, 1) as place
               from worded),
    shingles as materialized (
        select distinct doc_id, concat_ws(' ', word, lead(word) over text, lead(word, 2) over text) as shingle
        from placed
        window text as (partition by doc_id order by place)
        qualify place <= greatest(total - 2, 1)
    ),
    sizes as (select doc_id, count(shingle) as size from documents left join shingles using (doc_id) group by all),
    common as (
        select a.doc_id as here, b.doc_id as there, count(*) as shared
        from shingles a join shingles b using (shingle) group by all
    ),
    links as materialized (
        select here, there
        from common join sizes a on a.doc_id = here join sizes b on b.doc_id = there
        where 100 * shared >= 90 * (a.size + b.size - shared)
    ),
    reach(doc_id, other) as (
        select doc_id, doc_id from documents
        union
        select doc_id, there from reach join links on other = here
    )
    select doc_id, size as n_shingles, min(other) as component_id from reach join sizes using (doc_id) group by all
"""

TARGET_LIKENESS = rf"""
    with
    worded as (
        select doc_id, doc_id in (select doc_id from labels where quality = 1) as in_target,
               list_append(regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D.,;:"()]+'), '') as words
        from documents
    ),
    tokens as (
        select doc_id, in_target, unnest(words) as word, unnest(list_prepend('', words[:-2])) as previous from worded
    ),
    counted as (
        select doc_id, in_target, model, (model = 'background' or in_target)::int as one,
               sum(one) over (partition by model) - sum(one) over (partition by model, doc_id) as total,
               sum(one) over (partition by model, word) - sum(one) over (partition by model, word, doc_id) as unigram,
               sum(one) over (partition by model, previous)
                   - sum(one) over (partition by model, previous, doc_id) as context,
               sum(one) over (partition by model, previous, word)
                   - sum(one) over (partition by model, previous, word, doc_id) as bigram
        from tokens, (values ('target'), ('background')) models(model)
    ),
    losses as (
        select doc_id, in_target, model, uniform,
               if(total > 0, 0.9::double * unigram / total + 0.1 * uniform, uniform) as alone,
               -log2(if(context > 0, 0.3::double * bigram / context + 0.7 * alone, alone)) as bits
        from counted, (select 1 / count(distinct word) as uniform from tokens)
    )
    select doc_id, in_target, count(*) // 2 as n_tokens, avg(bits) filter (model = 'target') as target_bits,
           avg(bits) filter (model = 'background') as background_bits, target_bits - background_bits as score
    from losses group by doc_id, in_target
"""
